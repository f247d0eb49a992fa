-- The newest version of each corrected id.
SELECT * FROM box_score_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY issued_at DESC, update_id DESC) = 1
