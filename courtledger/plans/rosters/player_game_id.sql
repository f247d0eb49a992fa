SELECT id, game_date, player_id, row_id FROM ${linked_lines}
