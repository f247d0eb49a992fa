WITH lines AS (SELECT * REPLACE (fgm AS made, fga AS att), false AS house FROM ${counted_lines})
SELECT id, game_date, team, opponent, player_name,
    stops, stops_pct, team_def_rating, def_rating, game_score, usage_rate, eff_fg_pct, off_rating
FROM ${line_terms}
