-- Each feed's first line of every player-game, linked to the roster and with its ratios.
WITH firsts AS MATERIALIZED (
    FROM ${game_lines}
    QUALIFY row_number() OVER (
        PARTITION BY feed, game_date, team, player_name
        ORDER BY fetched_at, report_id, page_no, line_no
    ) = 1
),
linked AS (WITH box_scores AS (FROM firsts) FROM ${linked_lines})
SELECT * EXCLUDE (
    fetched_at, page_no, line_no, last_word, first_word, last_key, first_key, lowest_id,
    free_throw_percentage_standard
)
FROM (WITH box_scores AS (FROM linked) FROM ${derived_lines})
