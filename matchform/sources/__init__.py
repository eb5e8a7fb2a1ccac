"""Readers and writers: Parquet tables, landed JSON responses, CSV folders and table sinks."""
