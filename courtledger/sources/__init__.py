"""Readers for Parquet datasets, fixed-width reports and CSV files."""
