SELECT id, game_date, team, opponent, player_name, points_scored
FROM box_scores
ORDER BY game_date NULLS FIRST, team NULLS FIRST, id
