WITH lines AS (
    SELECT id, player_name, game_date, coalesce(dbl_trpl_double, 0) AS categories,
        row_number() OVER (PARTITION BY player_name ORDER BY game_date, id) AS game_no
    FROM ${derived_lines}
    WHERE player_name IS NOT NULL AND game_date IS NOT NULL
),
hits AS (
    SELECT *, game_no - row_number() OVER (PARTITION BY player_name ORDER BY game_no) AS run
    FROM lines WHERE categories >= 2
),
longest AS (
    SELECT player_name, count(*) AS streak, min(game_date) AS streak_start,
        max(game_date) AS streak_end
    FROM hits
    GROUP BY player_name, run
    QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY streak DESC, run) = 1
)
SELECT player_name, count(*) AS games, count(*) FILTER (categories >= 2) AS double_doubles,
    count(*) FILTER (categories >= 3) AS triple_doubles, coalesce(streak, 0) AS longest_streak,
    streak_start, streak_end
FROM lines LEFT JOIN longest USING (player_name)
GROUP BY ALL
