WITH sides AS ${team_game_totals}
SELECT s.phase, s.game_date, s.team, s.opponent, s.line_count, s.t_mp, m.t_mp AS mirror_mp,
    m.team IS NULL AS no_mirror,
    count(*) OVER (PARTITION BY s.phase, s.game_date, s.team) > 1 AS several_opponents,
    m.team IS NOT NULL AND (s.t_mp = m.t_mp) IS NOT TRUE AS minutes_differ
FROM sides AS s
LEFT JOIN sides AS m
    ON m.phase = s.phase AND m.game_date = s.game_date
    AND m.team = s.opponent AND m.opponent = s.team AND m.team <> s.team
QUALIFY no_mirror OR several_opponents OR minutes_differ
