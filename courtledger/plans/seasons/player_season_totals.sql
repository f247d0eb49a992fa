SELECT * EXCLUDE (high), fgm / nullif(fga, 0) AS fg_pct, tpm / nullif(tpa, 0) AS fg3_pct,
    ftm / nullif(fta, 0) AS ft_pct, pts / games AS ppg, high
FROM (
    SELECT season, phase, team, player_name, count(*) AS games,
        sum(COLUMNS('^(mp|fgm|fga|tpm|tpa|ftm|fta|orb|drb|trb|ast|pf|stl|tov|blk|pts)$'))::BIGINT,
        max(points_scored) AS high
    FROM ${named_lines}
    WHERE team IS NOT NULL
    GROUP BY season, phase, team, player_name
)
