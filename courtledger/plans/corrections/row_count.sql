SELECT (SELECT count(*) FROM box_scores) AS stored_rows, count(*) AS batch_rows,
    count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM box_scores)) AS new_keys
FROM box_score_updates
