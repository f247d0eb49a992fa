-- The box scores with their counts under short names. The house formulas count threes twice.
SELECT *, fgm + tpm AS made, fga + tpa AS att
FROM (
    SELECT *,
        minutes_played::BIGINT AS mp,
        field_goals::BIGINT AS fgm, field_goal_attempts::BIGINT AS fga,
        three_point_field_goals::BIGINT AS tpm, three_point_field_goal_attempts::BIGINT AS tpa,
        free_throws::BIGINT AS ftm, free_throw_attempts::BIGINT AS fta,
        offensive_rebounds::BIGINT AS orb, defensive_rebounds::BIGINT AS drb,
        total_rebounds::BIGINT AS trb, assists::BIGINT AS ast, personal_fouls::BIGINT AS pf,
        steals::BIGINT AS stl, turnovers::BIGINT AS tov, blocks::BIGINT AS blk,
        points_scored::BIGINT AS pts, year(game_date - INTERVAL 7 MONTH)::INT AS season
    FROM box_scores
)
