SELECT DISTINCT player_name, player_id,
    coalesce(strftime(game_date, '%Y-%m'), 'undated') AS game_month
FROM ${linked_lines}
SEMI JOIN (WITH roster AS ${csv_mapped_import} FROM ${folded_roster}) USING (last_key, first_key)
