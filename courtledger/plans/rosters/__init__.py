"""Rosters, player profiles and name matching for the box scores."""
