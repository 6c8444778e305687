"""Telemetry sources: Parquet datasets, message streams and in-memory data."""
