WITH feed AS (
    SELECT report_id, page_no, line_no, team,
        regexp_extract(name_team, '^[^,]*,[^,]*') AS player_name,
        games_played AS feed_games, tot_pts AS feed_points,
        make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day
    FROM ${season_totals_scan} JOIN totals_reports USING (report_id)
),
compared AS (
    SELECT feed.* EXCLUDE (fetch_day), count(id) AS stored_games,
        coalesce(sum(pts), 0)::BIGINT AS stored_points
    FROM feed
    LEFT JOIN (FROM ${counted_lines} WHERE phase = 'regular') AS line
        ON line.team = feed.team AND line.player_name = feed.player_name
        AND game_date < fetch_day AND season = year(fetch_day - INTERVAL 7 MONTH)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN stored_games < feed_games THEN 'games_missing'
        WHEN stored_games > feed_games THEN 'games_extra'
        WHEN stored_points <> feed_points THEN 'points_differ' ELSE 'ok' END AS status
FROM compared
