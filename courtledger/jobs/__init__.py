"""Batch jobs that write to the warehouse."""
