-- Every term of the ratings, over the using statement's `lines`, whose flag `house` picks the mode.
WITH shared AS MATERIALIZED (
    SELECT *,
        o_made / nullif(o_att, 0) AS f,
        pow(1 - o_ftm / nullif(o_fta, 0), 2) AS opp_m,
        f * (1 - d) / nullif(f * (1 - d) + (1 - f) * d, 0) AS w,
        CASE WHEN house THEN t_att + 0.4e0 * t_fta - 1.07e0 * orb_share * t_att - t_made + t_tov
            ELSE team_possessions END AS p,
        100 * (o_pts / nullif(p, 0)) AS t,
        o_pts / nullif(o_made + (1 - opp_m) * o_fta * 0.4e0, 0) AS s,
        mp / nullif(t_mp / 5, 0) AS l,
        l * (1.14e0 * ((t_ast - ast) / nullif(t_made, 0)))
            + (5::HUGEINT * t_ast * mp - ast::HUGEINT * t_mp)
            / nullif(5::HUGEINT * t_made * mp - made::HUGEINT * t_mp, 0) * (1 - l) AS q,
        ((t_pts - t_ftm) - (pts - ftm)) / nullif(2 * (t_att - att), 0) AS e,
        CASE WHEN pts <> ftm THEN 1 - 0.5e0 * ((pts - ftm) / nullif(2 * att, 0)) * q END AS c,
        CASE WHEN ftm <> 0 OR NOT house THEN pow(1 - ftm / nullif(fta, 0), 2) END AS m
    FROM lines JOIN ${side_terms} USING (phase, game_date, team, opponent)
),
unrounded AS MATERIALIZED (
    SELECT *,
        stl + blk * w * (1 - 1.07e0 * d) + drb * (1 - w)
            + ((o_att - o_made - t_blk) / nullif(t_mp, 0) * w * (1 - 1.07e0 * d)
                + (o_tov - t_stl) / nullif(t_mp, 0)) * mp
            + pf / nullif(t_pf, 0) * 0.4e0 * o_fta * opp_m AS stops,
        stops * o_mp / nullif(p * CASE WHEN house THEN t_mp ELSE mp END, 0) AS stops_pct,
        t + 0.2e0 * (100 * s * (1 - stops_pct) - t) AS def_rating,
        coalesce(made * c, 0) AS fg_part,
        0.5e0 * e * ast AS ast_part,
        coalesce((1 - m) * 0.4e0 * fta, 0) AS ft_part,
        orb * orb_weight * play_rate AS orb_part,
        (fg_part + ast_part + ft_part) * kept + orb_part AS scoring_poss,
        (att - made) * (1 - 1.07e0 * orb_share) AS fg_lost,
        coalesce(m * 0.4e0 * fta, 0) AS ft_lost,
        scoring_poss + fg_lost + ft_lost + tov AS total_poss,
        coalesce(2 * (made + 0.5e0 * tpm) * c, 0) AS prod_fg,
        2 * ((t_made - made + 0.5e0 * (t_tpm - tpm)) / nullif(t_made - made, 0))
            * 0.5e0 * e * ast AS prod_ast,
        orb_part * (t_pts / nullif(team_scores, 0)) AS prod_orb,
        (prod_fg + prod_ast + ftm) * kept + prod_orb AS points_produced
    FROM shared
)
SELECT *,
    printf('%.2f', t::FLOAT::DOUBLE)::DOUBLE + 0e0 AS team_def_rating,
    printf('%.2f', (pts + 0.4e0 * made - 0.7e0 * att - 0.4e0 * (fta - ftm) + 0.7e0 * orb
        + 0.3e0 * drb + stl + 0.7e0 * ast + 0.7e0 * blk - 0.4e0 * pf - tov
    )::FLOAT::DOUBLE)::DOUBLE + 0e0 AS game_score,
    printf('%.2f', (100 * ((att + 0.44e0 * fta + tov) * (t_mp / 5))
        / nullif(mp * (t_att + 0.44e0 * t_fta + t_tov), 0)
    )::FLOAT::DOUBLE)::DOUBLE + 0e0 AS usage_rate,
    printf('%.2f', coalesce((fgm + 0.5e0 * tpm) / nullif(att, 0), 0)
        ::FLOAT::DOUBLE)::DOUBLE + 0e0 AS eff_fg_pct,
    printf('%.2f', coalesce(100 * (points_produced / nullif(total_poss, 0)), 0)
        ::FLOAT::DOUBLE)::DOUBLE + 0e0 AS off_rating
FROM unrounded
