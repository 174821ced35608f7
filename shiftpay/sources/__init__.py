"""Readers and writers for Parquet tables, CSV files, reports and persistent job stores."""
