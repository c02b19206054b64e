"""Readers: stored Parquet tables and .xlsx workbooks."""
