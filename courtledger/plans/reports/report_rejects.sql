SELECT feed, report_id AS source_id, page_no, line_no, phase, line, reason
FROM ${report_lines}
WHERE is_data AND NOT is_accepted
