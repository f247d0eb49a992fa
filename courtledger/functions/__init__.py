"""Column expressions for rounding, names, dates and API keys."""
