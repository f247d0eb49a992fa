-- The accepted lines of the nightly feed and of the archive, typed.
SELECT feed, fetched_at, report_id, page_no, line_no, phase, game_date, f[2] AS team,
    f[3] AS opponent, f[4] AS player_name, f[5] AS player_position, f[6]::INT AS games_played,
    f[7]::INT AS minutes_played, f[8]::INT AS field_goals, f[9]::INT AS field_goal_attempts,
    f[10]::INT AS three_point_field_goals, f[11]::INT AS three_point_field_goal_attempts,
    f[12]::INT AS free_throws, f[13]::INT AS free_throw_attempts, f[14]::INT AS offensive_rebounds,
    f[15]::INT AS defensive_rebounds, f[16]::INT AS total_rebounds, f[17]::INT AS assists,
    f[18]::INT AS personal_fouls, f[19]::INT AS disqualifications, f[20]::INT AS steals,
    f[21]::INT AS turnovers, f[22]::INT AS blocks, f[23]::INT AS points_scored
FROM ${report_lines}
WHERE feed <> 'totals' AND is_accepted
