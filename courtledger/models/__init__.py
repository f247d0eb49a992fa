"""Fitted ratings, forecasts and other estimates."""
