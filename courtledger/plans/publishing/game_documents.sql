SELECT phase, game_date, team, opponent, t_pts AS points, o_pts AS opponent_points,
    list(
        struct_pack(id, player_name, minutes_played, points_scored, total_rebounds, assists)
        ORDER BY points_scored DESC NULLS LAST, id
    ) AS players
FROM box_scores JOIN ${team_game_totals} USING (phase, game_date, team, opponent)
GROUP BY ALL
