"""Data quality checks and repairs for the stored box scores."""
