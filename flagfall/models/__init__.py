"""Models trained on trip data.

Training scans the trips once and aggregates similar trips into weighted rows. Iterative fitting then
runs on these aggregates, whose row count levels off as the number of trips grows.
"""
