SELECT (4 - bit_count(grouping(season, phase, team, player_position)))::INT AS depth,
    season, phase, team, player_position, count(*) AS line_count,
    count(DISTINCT player_name) AS player_count, sum(mp)::BIGINT AS minutes,
    sum(pts)::BIGINT AS points, (sum(fgm) + sum(tpm) / 2) / nullif(sum(fga), 0) AS efg
FROM ${counted_lines}
GROUP BY ROLLUP (season, phase, team, player_position)
HAVING count(*) > 0
