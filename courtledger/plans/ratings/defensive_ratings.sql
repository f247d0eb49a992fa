SELECT id, game_date, team, opponent, player_name, stops, stops_pct, team_def_rating, def_rating
FROM ${house_terms}
