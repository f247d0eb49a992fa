WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT season, team, opponent FROM ${game_sides}),
reach AS (
    SELECT DISTINCT season, team, team AS other
    FROM ${counted_lines}
    WHERE season IS NOT NULL AND team IS NOT NULL
    UNION
    SELECT reach.season, reach.team, links.opponent
    FROM reach JOIN links ON links.season = reach.season AND links.team = reach.other
)
SELECT season, team, min(other) AS component, count(*) AS team_count FROM reach GROUP BY ALL
