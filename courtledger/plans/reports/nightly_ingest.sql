SELECT * EXCLUDE (feed, report_id) FROM ${new_game_lines} WHERE feed = 'nightly'
