"""Keyed writes and corrections."""
