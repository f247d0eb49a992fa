WITH entries AS (
    SELECT id, 0 AS source, loaded_at AS valid_from, 0 AS update_id,
        struct_pack(*COLUMNS(* EXCLUDE (id, loaded_at))) AS line
    FROM box_scores
    UNION
    SELECT id, 1, issued_at, update_id, struct_pack(*COLUMNS(* EXCLUDE (id, issued_at, update_id)))
    FROM box_score_updates
),
versions AS (
    FROM entries
    QUALIFY line IS DISTINCT FROM
        lag(line) OVER (PARTITION BY id ORDER BY source, valid_from, update_id)
)
SELECT id, (row_number() OVER timeline)::INT AS version_no, valid_from,
    lead(valid_from) OVER timeline AS valid_to, line.*
FROM versions
WINDOW timeline AS (PARTITION BY id ORDER BY source, valid_from, update_id)
