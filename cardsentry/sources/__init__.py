"""Readers and writers: Parquet tables, daily delimited files, workbooks."""
