"""Readers and writers: Parquet, CSV hand-offs and date-partitioned tables."""
