"""API keys, sign-ups and traffic."""
