"""Structured Streaming jobs that process incoming Parquet files.

Each function starts and returns a streaming query. Checkpoints are stored in the run's state
directory, so a query restarted on the same directory processes only new files. No job uses a
watermark, so late events are never dropped.
"""
