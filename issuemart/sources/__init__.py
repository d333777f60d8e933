"""Readers and writers: Parquet tables, JSON documents, CSV exports."""
