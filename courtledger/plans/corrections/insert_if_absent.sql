SELECT *, false AS inserted FROM box_scores
UNION ALL
SELECT * EXCLUDE (update_id, issued_at), issued_at, true
FROM box_score_updates
WHERE id NOT IN (SELECT id FROM box_scores)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY issued_at, update_id) = 1
