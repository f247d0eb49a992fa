-- The lines that have a player and a date.
SELECT * FROM ${counted_lines} WHERE player_name IS NOT NULL AND game_date IS NOT NULL
