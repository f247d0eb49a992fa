WITH rates AS (
    SELECT season, player_position, player_name, sum(mp)::BIGINT AS minutes,
        36 * sum(pts) / sum(mp) AS points_per36, 36 * sum(trb) / sum(mp) AS rebounds_per36,
        36 * sum(ast) / sum(mp) AS assists_per36
    FROM ${named_lines}
    WHERE player_position IS NOT NULL AND mp + pts + trb + ast IS NOT NULL
    GROUP BY ALL
    HAVING minutes >= 100
)
SELECT *,
    cume_dist() OVER (peers ORDER BY points_per36) AS points_percentile,
    cume_dist() OVER (peers ORDER BY rebounds_per36) AS rebounds_percentile,
    cume_dist() OVER (peers ORDER BY assists_per36) AS assists_percentile
FROM rates
WINDOW peers AS (PARTITION BY season, player_position)
