"""Structured Streaming jobs that incrementally update warehouse tables.

Trips arrive weeks late and some are dated decades ahead, so a watermark would drop valid rows.
Per-trip state would grow without bound in the state store, so it is kept in date-partitioned
tables instead. Each micro-batch reads only the partitions it affects.
"""
