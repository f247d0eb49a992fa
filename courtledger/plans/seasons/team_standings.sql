SELECT season, phase, team, count(*) AS games, count(*) FILTER (margin > 0) AS wins,
    count(*) FILTER (margin < 0) AS losses, count(*) FILTER (margin = 0) AS draws,
    sum(t.pts)::BIGINT AS points_for, sum(o.pts)::BIGINT AS points_against,
    list_max([
        length(run) FOR run IN
        string_split(string_agg(if(margin > 0, 'W', '-'), '' ORDER BY game_date, opponent), '-')
    ]) AS longest_win_streak,
    wins / games AS win_pct
FROM ${game_sides}
GROUP BY season, phase, team
