WITH merged AS MATERIALIZED ${box_score_upsert},
earlier AS (SELECT id, player_id AS old_player_id FROM ${linked_lines}),
linked AS (WITH box_scores AS (FROM merged) FROM ${linked_lines})
SELECT id, game_date, team, player_name, change_type, old_player_id, player_id, row_id,
    field_goal_percentage, three_point_percentage, free_throw_percentage, assist_to_turnover,
    dbl_trpl_double
FROM (WITH box_scores AS (FROM linked) FROM ${derived_lines}) LEFT JOIN earlier USING (id)
