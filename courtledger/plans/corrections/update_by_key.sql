SELECT *, false AS matched FROM box_scores WHERE id NOT IN (SELECT id FROM box_score_updates)
UNION ALL
SELECT b.id, b.phase, b.game_date, b.team, b.opponent, b.player_name, b.player_position,
    u.* EXCLUDE (
        update_id, issued_at, id, phase, game_date, team, opponent, player_name, player_position
    ),
    b.loaded_at, true
FROM box_scores AS b JOIN ${newest_updates} AS u ON u.id = b.id
