SELECT * EXCLUDE (feed, fetched_at) FROM ${game_lines} WHERE feed = 'nightly'
