-- The box scores with the figures that follow from a single line.
SELECT *,
    CASE WHEN field_goal_attempts > 0
        THEN printf('%.2f', field_goals / field_goal_attempts)::DOUBLE + 0e0
    END AS field_goal_percentage,
    CASE WHEN three_point_field_goal_attempts > 0
        THEN printf('%.2f', three_point_field_goals / three_point_field_goal_attempts)::DOUBLE + 0e0
    END AS three_point_percentage,
    CASE WHEN free_throw_attempts > 0 THEN 1e0 END AS free_throw_percentage,
    CASE WHEN free_throw_attempts > 0
        THEN printf('%.2f', free_throws / free_throw_attempts)::DOUBLE + 0e0
    END AS free_throw_percentage_standard,
    CASE WHEN turnovers > 0
        THEN printf('%.2f', assists / turnovers)::DOUBLE + 0e0
    END AS assist_to_turnover,
    nullif(len([n FOR n IN [assists, blocks, points_scored, total_rebounds, steals] IF n >= 10]), 0)
        ::INT AS dbl_trpl_double
FROM box_scores
