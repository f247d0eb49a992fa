"""Parsing and ingestion of the fixed-width reports."""
