SELECT report_id AS file_id, * EXCLUDE (feed, report_id)
FROM ${new_game_lines}
WHERE feed = 'archive'
