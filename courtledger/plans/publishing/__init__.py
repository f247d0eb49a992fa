"""Statistics exports for downstream consumers."""
