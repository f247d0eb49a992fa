WITH lines AS ${count_lists}
SELECT id, 'missing_key' AS rule_name FROM lines
WHERE game_date IS NULL OR team IS NULL OR opponent IS NULL OR player_name IS NULL
UNION ALL SELECT id, 'missing_count' FROM lines WHERE list_count(counts) < 18
UNION ALL SELECT id, 'negative_count' FROM lines WHERE list_min(counts) < 0
UNION ALL SELECT id, 'made_over_attempts' FROM lines WHERE fgm > fga OR tpm > tpa OR ftm > fta
UNION ALL SELECT id, 'rebound_sum' FROM lines WHERE trb <> orb + drb
UNION ALL SELECT id, 'point_sum' FROM lines WHERE pts <> 2 * fgm + tpm + ftm
UNION ALL SELECT id, 'repeat' FROM lines
QUALIFY row_number() OVER (PARTITION BY game_date, team, player_name ORDER BY id) > 1
