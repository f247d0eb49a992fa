WITH lines AS (SELECT * REPLACE (fgm AS made, fga AS att), false AS house FROM ${counted_lines}),
rated AS MATERIALIZED (FROM ${line_terms} WHERE p > 0),
usual AS (
    SELECT season, phase, sum(t_pts) / sum(p) AS v
    FROM (SELECT DISTINCT season, phase, game_date, team, opponent, t_pts, p FROM rated)
    WHERE t_pts IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT season, phase, team, player_name, mp,
        (points_produced - 0.92e0 * v * total_poss) / nullif(0.32e0 * v * p, 0) AS offence,
        mp / nullif(t_mp, 0) * (1.08e0 * v - def_rating / 100) / nullif(0.32e0 * v, 0) AS defence
    FROM rated JOIN usual USING (season, phase)
)
SELECT season, phase, team, player_name, count(*) AS games, sum(mp)::BIGINT AS minutes,
    sum(offence) AS off_win_shares, sum(defence) AS def_win_shares,
    sum(offence) + sum(defence) AS win_shares
FROM shares
WHERE player_name IS NOT NULL AND offence IS NOT NULL AND defence IS NOT NULL
GROUP BY ALL
