"""Season and career statistics for players and teams."""
