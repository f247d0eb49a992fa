WITH conceded AS (
    SELECT season, opponent AS defending_team, player_position, count(*) AS line_count,
        sum(mp)::BIGINT AS minutes, sum(pts)::BIGINT AS points
    FROM ${counted_lines}
    WHERE season IS NOT NULL AND opponent IS NOT NULL AND player_position IS NOT NULL
        AND pts IS NOT NULL AND mp > 0
    GROUP BY ALL
)
SELECT *, 48 * points / minutes AS points_per48,
    points_per48 / nullif(48 * sum(points) OVER peers / sum(minutes) OVER peers, 0) AS relative_rate
FROM conceded
WINDOW peers AS (PARTITION BY season, player_position)
