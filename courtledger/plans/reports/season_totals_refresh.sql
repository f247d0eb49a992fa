WITH newest AS MATERIALIZED (
    SELECT league_id, line.*
    FROM ${season_totals_scan} AS line JOIN totals_reports USING (report_id)
    QUALIFY rank() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, report_id DESC) = 1
)
SELECT newest.*, player_id
FROM newest
JOIN (
    WITH box_scores AS (SELECT name_team AS player_name FROM newest) FROM ${resolve_with_fallback}
) ON player_name = name_team
