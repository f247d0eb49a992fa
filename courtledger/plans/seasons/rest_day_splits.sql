WITH rested AS (
    SELECT s.*, s.game_date - before.game_date - 1 AS days_off
    FROM ${game_sides} AS s
    ASOF LEFT JOIN (SELECT DISTINCT team, season, game_date FROM ${counted_lines}) AS before
        ON s.team = before.team AND s.season = before.season AND s.game_date > before.game_date
)
SELECT season, (CASE WHEN days_off IS NULL THEN -1 ELSE least(days_off, 7) END)::INT AS rest_days,
    count(*) AS side_count, count(*) FILTER (margin > 0) AS wins,
    sum(margin)::BIGINT AS total_margin, avg(t.pts) AS mean_points
FROM rested
GROUP BY ALL
