SELECT phase, game_date, team AS team_a, opponent AS team_b, t.pts AS points_a, o.pts AS points_b,
    CASE sign(margin) WHEN 1 THEN team WHEN -1 THEN opponent END AS winner,
    t.line_count + o.line_count AS line_count,
    greatest(t.first_loaded_at, o.first_loaded_at) AS paired_at,
    greatest(t.last_loaded_at, o.last_loaded_at) AS last_loaded_at
FROM ${game_sides}
WHERE team < opponent
