"""Readers and writers: Parquet tables, headed CSV folders, JDBC and raw export files."""
