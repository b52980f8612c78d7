"""Flagfall: a taxi-trip warehouse on Apache Spark.

Monthly trip files are landed, standardized into a bronze table, cleaned into a silver table and
modelled as a gold star schema. Quality checks, reports, streams and models work on those tables.
"""

__version__ = "0.1.0"
