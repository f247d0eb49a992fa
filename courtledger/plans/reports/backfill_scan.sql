SELECT report_id AS file_id, * EXCLUDE (feed, fetched_at, report_id)
FROM ${game_lines}
WHERE feed = 'archive'
