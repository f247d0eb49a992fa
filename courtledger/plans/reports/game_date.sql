SELECT report_id, page_no, line_no, coalesce(f[1], '') AS date_text, game_date
FROM ${report_lines}
WHERE feed = 'nightly' AND is_data
