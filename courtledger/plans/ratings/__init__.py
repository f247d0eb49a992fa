"""Team totals, possessions and ratings."""
