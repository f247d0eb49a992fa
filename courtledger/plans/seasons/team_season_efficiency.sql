SELECT season, s.phase, team, count(*) AS games, sum(game_possessions_standard) AS possessions,
    possessions / games AS pace,
    100 * sum(t.pts) / nullif(possessions, 0) AS off_efficiency,
    100 * sum(o.pts) / nullif(possessions, 0) AS def_efficiency,
    (sum(t.fgm) + sum(t.tpm) / 2) / nullif(sum(t.fga), 0) AS efg,
    sum(t.tov) / nullif(possessions, 0) AS turnover_rate,
    sum(t.orb) / nullif(sum(t.orb) + sum(o.drb), 0) AS orb_rate,
    sum(t.ftm) / nullif(sum(t.fga), 0) AS free_throw_rate
FROM ${game_sides} AS s
JOIN ${game_possessions} AS g
    ON g.phase = s.phase AND g.game_date = s.game_date
    AND team_a = least(team, opponent) AND team_b = greatest(team, opponent)
WHERE game_possessions_standard IS NOT NULL
GROUP BY season, s.phase, team
