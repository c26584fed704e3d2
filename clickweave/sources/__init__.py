"""Readers and writers: Parquet tables, text formats, JDBC and nested records."""
