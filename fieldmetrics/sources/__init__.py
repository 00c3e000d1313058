"""Readers and writers for Parquet tables, CSV files and directories, databases and published reports."""
