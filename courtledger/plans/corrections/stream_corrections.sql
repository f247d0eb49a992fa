SELECT id, update_id, m.phase, m.game_date, m.team, m.opponent, m.player_name,
    m.minutes_played, m.points_scored, def_rating, off_rating
FROM ${box_score_upsert} AS m
LEFT JOIN ${newest_updates} USING (id)
LEFT JOIN ${ratings_refresh} USING (id)
