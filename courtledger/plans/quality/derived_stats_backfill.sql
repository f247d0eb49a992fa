SELECT id, field_goal_percentage, three_point_percentage, free_throw_percentage,
    free_throw_percentage_standard, assist_to_turnover, dbl_trpl_double
FROM ${derived_lines}
