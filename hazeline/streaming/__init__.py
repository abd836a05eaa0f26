"""Structured Streaming jobs that update the tables as new files arrive.

A watermark would drop late backfills, and streaming deduplication keeps the first version of a
reading instead of its latest revision. Most jobs therefore keep their state in date-partitioned
tables and update them idempotently from `foreachBatch`, so batches are safe to replay.
"""
