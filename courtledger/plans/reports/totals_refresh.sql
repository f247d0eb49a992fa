SELECT league_id, 'regular' AS phase, report_id, page_no, line_no, team, name_team AS player_name,
    player_id, games_played AS games, tot_min AS minutes, tot_pts AS points
FROM ${season_totals_refresh}
UNION ALL
SELECT league_id, 'playoffs', report_id, page_no, line_no, team, name, player_id, gms, minutes, pts
FROM ${playoff_totals_refresh}
