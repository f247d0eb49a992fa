WITH averages AS (
    SELECT season, phase, stat, player_name, count(*) AS games, sum(amount)::BIGINT AS total
    FROM (UNPIVOT ${named_lines} ON pts, trb, ast, stl, blk INTO NAME stat VALUE amount)
    GROUP BY ALL
    HAVING games >= 5
)
SELECT season, phase, stat,
    row_number() OVER (
        PARTITION BY season, phase, stat ORDER BY total / games DESC, games DESC, player_name
    )::INT AS place,
    player_name, games, total, total / games AS per_game
FROM averages
QUALIFY place <= 10
