SELECT id, field_goal_percentage, three_point_percentage, free_throw_percentage,
    free_throw_percentage_standard
FROM ${derived_lines}
