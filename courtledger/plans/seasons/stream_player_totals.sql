WITH counted AS (
    FROM ${named_lines}
    WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_date, team, player_name ORDER BY loaded_at, id) = 1
)
SELECT season, phase, player_name, count(*) AS games, sum(mp)::BIGINT AS minutes,
    sum(pts)::BIGINT AS points, sum(trb)::BIGINT AS rebounds, sum(ast)::BIGINT AS assists,
    max(game_date) AS last_game
FROM counted
GROUP BY season, phase, player_name
