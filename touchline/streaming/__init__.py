"""Incremental jobs implemented as Structured Streaming queries over Parquet landing folders."""
