SELECT DISTINCT phase, player_name, game_date, season, count(*) OVER so_far AS games,
    (sum(mp) OVER so_far)::BIGINT AS minutes, (sum(pts) OVER so_far)::BIGINT AS points,
    (sum(trb) OVER so_far)::BIGINT AS rebounds, (sum(ast) OVER so_far)::BIGINT AS assists,
    max(points_scored) OVER so_far AS high
FROM ${named_lines}
WINDOW so_far AS (PARTITION BY phase, player_name, season ORDER BY game_date)
