SELECT report_id, page_no, line_no, phase, line
FROM ${report_lines}
WHERE feed = 'nightly' AND is_data
