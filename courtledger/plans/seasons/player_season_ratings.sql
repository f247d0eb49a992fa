SELECT season, phase, team, player_name, count(*) AS games, sum(mp)::BIGINT AS minutes,
    weighted_avg(usage_rate, mp) AS usage_rate, weighted_avg(off_rating, mp) AS off_rating,
    weighted_avg(def_rating, mp) AS def_rating, max(game_score) AS best_game_score
FROM ${house_terms}
WHERE mp > 0 AND player_name IS NOT NULL
GROUP BY season, phase, team, player_name
