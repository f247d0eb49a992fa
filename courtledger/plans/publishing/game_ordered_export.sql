SELECT id, row_number() OVER (ORDER BY game_date NULLS FIRST, team NULLS FIRST, id) AS row_no,
    game_date, team, opponent, player_name, points_scored
FROM box_scores
