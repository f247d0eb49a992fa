-- The box scores linked to the roster by first and last name.
SELECT *, coalesce(lowest_id, -1) AS player_id, strftime(game_date, '%Y%m%d') || player_id AS row_id
FROM ${keyed_lines}
LEFT JOIN (
    SELECT last_key, first_key, min(id) AS lowest_id
    FROM ${folded_roster} WHERE is_active GROUP BY ALL
) USING (last_key, first_key)
