"""Readers and writers for parquet, CSV and JDBC sources and sinks."""
