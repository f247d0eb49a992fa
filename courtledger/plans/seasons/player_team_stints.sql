WITH lines AS (
    SELECT player_name, team, game_date,
        row_number() OVER (PARTITION BY player_name ORDER BY game_date, id) AS game_no,
        row_number() OVER (PARTITION BY player_name, team ORDER BY game_date, id) AS team_game_no
    FROM ${named_lines}
    WHERE team IS NOT NULL AND player_name <> 'Others, Bench'
)
SELECT player_name, (row_number() OVER career)::INT AS stint_no, team,
    lag(team) OVER career AS previous_team,
    min(game_date) AS first_game, max(game_date) AS last_game, count(*) AS games
FROM lines
GROUP BY player_name, team, game_no - team_game_no
WINDOW career AS (PARTITION BY player_name ORDER BY min(game_no))
