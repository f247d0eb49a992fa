WITH newest AS ${newest_updates},
different AS (
    SELECT * EXCLUDE (update_id, issued_at) FROM newest
    EXCEPT SELECT * EXCLUDE (loaded_at) FROM box_scores
)
SELECT *, 'unchanged' AS change_type FROM box_scores WHERE id NOT IN (SELECT id FROM different)
UNION ALL
SELECT * EXCLUDE (update_id, issued_at), issued_at,
    CASE WHEN id IN (SELECT id FROM box_scores) THEN 'updated' ELSE 'inserted' END
FROM newest
WHERE id IN (SELECT id FROM different)
