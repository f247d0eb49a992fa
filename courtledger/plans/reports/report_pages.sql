SELECT feed, report_id, league_id, page_no, phase, count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_accepted) AS accepted_lines
FROM ${report_lines}
WHERE feed <> 'archive'
GROUP BY ALL
