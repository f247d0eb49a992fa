WITH imported AS ${roster_import}
SELECT id, earlier.player_name, earlier.player_id AS old_player_id,
    later.player_id AS new_player_id, later.row_id
FROM ${linked_lines} AS earlier
JOIN (WITH roster AS (FROM imported) FROM ${linked_lines}) AS later USING (id)
WHERE earlier.player_id <> later.player_id
