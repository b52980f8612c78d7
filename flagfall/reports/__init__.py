"""Reports on silver trips.

Each report aggregates the trips in a single scan before joining or ranking, so window functions
and lookups run at zone or day grain rather than trip grain.
"""
