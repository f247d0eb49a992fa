SELECT id, player_name, last_word, first_word FROM ${keyed_lines}
