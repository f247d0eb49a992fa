-- Both sides of every game; `t` holds the side's sums and `o` its mirror's.
WITH summed AS (
    SELECT season, phase, game_date, team, opponent, count(*) AS line_count,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
        sum(COLUMNS('^(mp|pts|made|att|fgm|fga|tpm|ftm|fta|orb|drb|tov)$'))::BIGINT
    FROM ${counted_lines}
    GROUP BY season, phase, game_date, team, opponent
)
SELECT t.season, t.phase, t.game_date, t.team, t.opponent, t.pts - o.pts AS margin, t, o
FROM summed AS t
JOIN summed AS o
    ON o.phase = t.phase AND o.game_date = t.game_date
    AND o.team = t.opponent AND o.opponent = t.team
WHERE t.team <> t.opponent AND t.pts IS NOT NULL AND o.pts IS NOT NULL
