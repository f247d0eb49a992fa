SELECT id, phase, game_date, team, opponent, player_name,
    made AS player_fg, att AS player_fga, orb + drb AS player_trb,
    count(*) OVER same_key AS copies,
    count(DISTINCT counts::VARCHAR) OVER same_key > 1 AS has_conflict
FROM ${count_lists}
WINDOW same_key AS (PARTITION BY game_date, team, player_name)
QUALIFY id = min(id) OVER same_key
