-- Those first lines whose player-game is not stored.
FROM ${first_game_lines} AS line
ANTI JOIN box_scores AS held
    ON held.game_date = line.game_date AND held.player_name = line.player_name
    AND held.team IS NOT DISTINCT FROM line.team
