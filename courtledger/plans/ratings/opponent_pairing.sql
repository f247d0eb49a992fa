SELECT phase, game_date, team, opponent, t_mp, t_pts, o_mp, o_pts
FROM ${team_game_totals}
WHERE is_paired
