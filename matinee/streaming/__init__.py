"""Structured Streaming jobs. Each starts a query that maintains tables in a folder with exactly-once semantics.

Per-key state is kept in Spark's state store. These jobs accept arbitrarily late data, so they set no watermark and
their state never expires; `matinee.session.RECOMMENDED_SETTINGS` stores it in RocksDB.
"""
