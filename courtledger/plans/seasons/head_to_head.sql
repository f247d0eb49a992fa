WITH sides AS (
    SELECT *, least(team, opponent) AS team_a, greatest(team, opponent) AS team_b
    FROM ${game_sides}
),
best AS (
    SELECT team_a, team_b, player_name AS top_scorer, points_scored AS top_points
    FROM sides JOIN box_scores USING (phase, game_date, team, opponent)
    QUALIFY row_number() OVER (
        PARTITION BY team_a, team_b ORDER BY points_scored DESC NULLS LAST, id
    ) = 1
)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (margin > 0) AS a_wins,
    count(*) FILTER (margin < 0) AS b_wins, sum(t.pts)::BIGINT AS a_points,
    sum(o.pts)::BIGINT AS b_points, max(game_date) AS last_game, top_scorer, top_points
FROM sides JOIN best USING (team_a, team_b)
WHERE team = team_a
GROUP BY ALL
