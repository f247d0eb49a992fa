SELECT DISTINCT phase, game_date, team, opponent, team_def_rating FROM ${house_terms}
