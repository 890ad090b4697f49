"""Structured Streaming jobs: incremental ingest and running counts that survive restarts.

Each job watches a landing folder of Parquet files, keeps its progress in a
checkpoint folder on shared storage and writes idempotently, so a stop and
restart at any point neither loses nor repeats rows.
"""
