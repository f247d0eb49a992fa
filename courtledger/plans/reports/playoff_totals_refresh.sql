WITH newest AS MATERIALIZED (
    SELECT league_id, line.*
    FROM ${playoff_totals_project} AS line JOIN totals_reports USING (report_id)
    QUALIFY rank() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, report_id DESC) = 1
)
SELECT newest.*, player_id
FROM newest
JOIN (
    WITH box_scores AS (SELECT DISTINCT name AS player_name, NULL::DATE AS game_date FROM newest)
    FROM ${linked_lines}
) ON player_name = name
