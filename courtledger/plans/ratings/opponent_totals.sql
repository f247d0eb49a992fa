SELECT phase, game_date, team AS opponent,
    sum(mp)::BIGINT AS o_mp, sum(pts)::BIGINT AS o_pts, sum(made)::BIGINT AS o_made,
    sum(att)::BIGINT AS o_att, sum(ftm)::BIGINT AS o_ftm, sum(fta)::BIGINT AS o_fta,
    sum(orb)::BIGINT AS o_orb, sum(drb)::BIGINT AS o_drb, sum(orb + drb)::BIGINT AS o_reb,
    sum(tov)::BIGINT AS o_tov
FROM ${counted_lines}
WHERE game_date IS NOT NULL AND team IS NOT NULL
GROUP BY phase, game_date, team
