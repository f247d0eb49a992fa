WITH phases AS (
    SELECT season, player_name, phase, count(*) AS games,
        36 * sum(pts) / nullif(sum(mp), 0) AS per36,
        (sum(fgm) + sum(tpm) / 2) / nullif(sum(fga), 0) AS efg
    FROM ${named_lines}
    GROUP BY ALL
)
SELECT season, player_name, r.games AS regular_games, p.games AS playoff_games,
    r.per36 AS regular_per36, p.per36 AS playoff_per36, r.efg AS regular_efg, p.efg AS playoff_efg
FROM phases AS r JOIN phases AS p USING (season, player_name)
WHERE r.phase = 'regular' AND p.phase = 'playoffs'
