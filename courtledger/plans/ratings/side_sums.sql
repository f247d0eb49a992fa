-- Each side's sums beside its opponent's, over a table `lines` that the using statement defines.
SELECT t.*, o.team IS NOT NULL AS is_paired, o.* EXCLUDE (phase, game_date, team)
FROM (
    SELECT phase, game_date, team, opponent, count(*) AS line_count,
        sum(mp)::BIGINT AS t_mp, sum(pts)::BIGINT AS t_pts, sum(made)::BIGINT AS t_made,
        sum(att)::BIGINT AS t_att, sum(tpm)::BIGINT AS t_tpm, sum(ftm)::BIGINT AS t_ftm,
        sum(fta)::BIGINT AS t_fta, sum(orb)::BIGINT AS t_orb, sum(drb)::BIGINT AS t_drb,
        sum(ast)::BIGINT AS t_ast, sum(pf)::BIGINT AS t_pf, sum(stl)::BIGINT AS t_stl,
        sum(blk)::BIGINT AS t_blk, sum(tov)::BIGINT AS t_tov
    FROM lines
    WHERE game_date IS NOT NULL AND team IS NOT NULL AND opponent IS NOT NULL
    GROUP BY ALL
) AS t
LEFT JOIN (
    SELECT phase, game_date, team,
        sum(mp)::BIGINT AS o_mp, sum(pts)::BIGINT AS o_pts, sum(made)::BIGINT AS o_made,
        sum(att)::BIGINT AS o_att, sum(ftm)::BIGINT AS o_ftm, sum(fta)::BIGINT AS o_fta,
        sum(orb)::BIGINT AS o_orb, sum(drb)::BIGINT AS o_drb, sum(orb + drb)::BIGINT AS o_reb,
        sum(tov)::BIGINT AS o_tov
    FROM lines
    GROUP BY ALL
) AS o ON o.phase = t.phase AND o.game_date = t.game_date AND o.team = t.opponent
