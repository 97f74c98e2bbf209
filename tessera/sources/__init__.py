"""Readers and writers: Parquet tables, text lines, CSV, JSON lines,
catalog tables, JDBC and text sinks."""
