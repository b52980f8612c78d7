"""Structured Streaming jobs that incrementally update tables as files arrive.

Trips can arrive months late, and some are dated decades in the future. A watermark would drop the
former and be advanced too far by the latter, so no job uses one. State bounded by zones and
calendar periods is kept in Spark's RocksDB state store. Per-trip state is kept in date-partitioned
tables, from which each micro-batch reads only the partitions for its own dates.

Every job returns an unstarted ``DataStreamWriter`` so that the caller can choose the trigger.
"""
