"""Structured Streaming jobs that keep a store's tables up to date.

Each job takes a streaming DataFrame and returns a configured writer; the caller sets the trigger and
starts it. No job uses a watermark, because late data must not be dropped. Spark's state store is used
only for low-cardinality keys; per-row state is kept in time-partitioned tables instead.
"""
