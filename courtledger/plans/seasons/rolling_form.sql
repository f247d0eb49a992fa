SELECT id, player_name, game_date, (count(*) OVER last_five)::INT AS last5_games,
    avg(pts) OVER last_five AS last5_points,
    sum(fgm) OVER last_five / nullif(sum(fga) OVER last_five, 0) AS last5_fg_pct,
    (sum(mp) OVER thirty_days)::BIGINT AS minutes_30d
FROM ${named_lines}
WINDOW last_five AS (PARTITION BY player_name ORDER BY game_date, id ROWS 4 PRECEDING),
    thirty_days AS (PARTITION BY player_name ORDER BY game_date RANGE INTERVAL 29 DAY PRECEDING)
