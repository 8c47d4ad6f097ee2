"""Structured Streaming versions of the reports.

Streams read folders where new Parquet files land. Every query keeps its
progress and state in a checkpoint folder, and each sink either appends through
Spark's exactly-once file sink or writes absolute values idempotently from
``foreachBatch``, so a restarted query neither loses nor double-counts rows.
"""
