SELECT id, last_word, first_word, player_id, row_id FROM ${linked_lines}
