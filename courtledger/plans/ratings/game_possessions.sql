WITH estimates AS (
    SELECT *, t.orb / nullif(t.orb + o.drb, 0) AS share,
        t.att + 0.4e0 * t.fta - 1.07e0 * share * (t.att - t.made) + t.tov AS house,
        t.fga + 0.4e0 * t.fta - 1.07e0 * share * (t.fga - t.fgm) + t.tov AS standard
    FROM ${game_sides}
)
SELECT phase, game_date, least(team, opponent) AS team_a, greatest(team, opponent) AS team_b,
    CASE count(house) WHEN 2 THEN sum(house) / 2 END AS game_possessions,
    CASE count(standard) WHEN 2 THEN sum(standard) / 2 END AS game_possessions_standard
FROM estimates
GROUP BY ALL
