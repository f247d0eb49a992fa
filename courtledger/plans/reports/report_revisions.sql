WITH counts AS (
    UNPIVOT (FROM ${game_lines} WHERE feed = 'nightly')
    ON COLUMNS(* EXCLUDE (
        feed, fetched_at, report_id, page_no, line_no, phase, game_date, team, opponent,
        player_name, player_position
    ))
    INTO NAME stat VALUE amount
)
SELECT game_date, team, player_name, stat,
    first(amount ORDER BY fetched_at, report_id, page_no, line_no) AS old_value,
    last(amount ORDER BY fetched_at, report_id, page_no, line_no) AS new_value,
    first(report_id ORDER BY fetched_at, report_id) AS old_report_id,
    last(report_id ORDER BY fetched_at, report_id) AS new_report_id,
    count(*) AS deliveries
FROM counts
GROUP BY ALL
HAVING old_value <> new_value
