SELECT game_date,
    row_number() OVER (PARTITION BY game_date ORDER BY game_score DESC, id)::INT AS place,
    id, team, player_name, points_scored, game_score
FROM box_scores JOIN ${game_score} USING (id)
WHERE game_date IS NOT NULL AND game_score IS NOT NULL
QUALIFY place <= 10
