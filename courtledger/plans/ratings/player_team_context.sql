WITH lines AS ${counted_lines},
own AS (
    SELECT phase, game_date, team, opponent,
        sum(mp)::BIGINT AS t_mp, sum(pts)::BIGINT AS t_pts, sum(trb)::BIGINT AS t_trb
    FROM lines GROUP BY ALL
),
other AS (
    SELECT phase, game_date, team, sum(pts)::BIGINT AS o_pts, sum(trb)::BIGINT AS o_trb
    FROM lines GROUP BY ALL
)
SELECT id, other.team IS NOT NULL AS is_paired, t_mp, t_pts, t_trb, o_pts, o_trb,
    mp / nullif(t_mp / 5, 0) AS floor_share,
    pts / nullif(t_pts, 0) AS points_share,
    trb / nullif(t_trb + o_trb, 0) AS rebound_share
FROM lines
LEFT JOIN own USING (phase, game_date, team, opponent)
LEFT JOIN other
    ON other.phase = own.phase AND other.game_date = own.game_date AND other.team = own.opponent
