-- The terms that all lines of a paired side share, over the using statement's `lines`.
SELECT *,
    t_orb / nullif(t_orb + o_drb, 0) AS orb_share,
    o_orb / nullif(o_orb + t_drb, 0) AS d,
    t_att + 0.4e0 * t_fta - 1.07e0 * orb_share * (t_att - t_made) + t_tov AS team_possessions,
    o_att + 0.4e0 * o_fta - 1.07e0 * d * (o_att - o_made) + o_tov AS opp_possessions,
    t_made + (1 - pow(1 - t_ftm / nullif(t_fta, 0), 2)) * t_fta * 0.4e0 AS team_scores,
    team_scores / nullif(t_att + t_fta * 0.4e0 + t_tov, 0) AS play_rate,
    (1 - orb_share) * play_rate
        / nullif((1 - orb_share) * play_rate + orb_share * (1 - play_rate), 0) AS orb_weight,
    1 - t_orb / nullif(team_scores, 0) * orb_weight * play_rate AS kept
FROM ${side_sums}
WHERE is_paired
