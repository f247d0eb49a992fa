SELECT id, game_date, team, opponent, player_name,
    stops, stops_pct, team_def_rating, def_rating, game_score, usage_rate, eff_fg_pct, off_rating
FROM ${house_terms}
