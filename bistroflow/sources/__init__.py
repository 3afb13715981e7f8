"""Readers: Parquet tables by name, and typed readers for JSON payload text."""
