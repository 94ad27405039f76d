"""Readers: Parquet landing tables and raw telemetry CSV files."""
