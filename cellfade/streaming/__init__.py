"""Streaming jobs that update tables from incoming Parquet files with exactly-once semantics.

No job uses a watermark, because readouts can arrive months late and must never be dropped.
"""
