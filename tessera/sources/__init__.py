"""Readers and writers: hospital CSV exports, k-NN text lines, run logs, snapshots,
catalog registration and Parquet ingest."""
