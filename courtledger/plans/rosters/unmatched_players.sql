SELECT player_name,
    CASE WHEN last_word IS NULL OR first_word IS NULL THEN 'bad_name'
        WHEN listed THEN 'inactive' ELSE 'absent' END AS reason,
    count(*) AS line_count, count(DISTINCT team) AS team_count,
    min(game_date) AS first_game, max(game_date) AS last_game
FROM ${linked_lines}
LEFT JOIN (SELECT DISTINCT last_key, first_key, true AS listed FROM ${folded_roster})
    USING (last_key, first_key)
WHERE player_name IS NOT NULL AND lowest_id IS NULL
GROUP BY ALL
