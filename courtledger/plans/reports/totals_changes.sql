WITH entries AS MATERIALIZED (
    FROM ${season_totals_scan}
    QUALIFY row_number() OVER (
        PARTITION BY report_id, team, name_team ORDER BY page_no, line_no
    ) = 1
),
pairs AS (
    SELECT league_id, report_id AS newer_id,
        lag(report_id) OVER (PARTITION BY league_id ORDER BY fetched_at, report_id) AS older_id
    FROM totals_reports SEMI JOIN entries USING (report_id)
    QUALIFY older_id IS NOT NULL
)
SELECT coalesce(n.league_id, o.league_id) AS league_id,
    coalesce(n.newer_id, o.newer_id) AS report_id,
    coalesce(n.older_id, o.older_id) AS previous_report_id,
    coalesce(n.team, o.team) AS team, coalesce(n.name_team, o.name_team) AS name_team,
    CASE WHEN o.name_team IS NULL THEN 'added' WHEN n.name_team IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    coalesce(n.games_played, 0) - coalesce(o.games_played, 0) AS games_delta,
    coalesce(n.tot_min, 0) - coalesce(o.tot_min, 0) AS minutes_delta,
    coalesce(n.tot_pts, 0) - coalesce(o.tot_pts, 0) AS points_delta
FROM (FROM pairs JOIN entries ON report_id = newer_id) AS n
FULL JOIN (FROM pairs JOIN entries ON report_id = older_id) AS o
    ON n.newer_id = o.newer_id AND n.name_team = o.name_team AND n.team IS NOT DISTINCT FROM o.team
WHERE change_type <> 'changed' OR [games_delta, minutes_delta, points_delta] <> [0, 0, 0]
