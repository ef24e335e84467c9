"""Readers: parquet tables, message topics, delimited lines and JDBC dimensions."""
