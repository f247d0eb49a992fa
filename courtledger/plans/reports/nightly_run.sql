WITH inserted AS MATERIALIZED ${nightly_ingest},
grown AS (FROM box_scores UNION ALL BY NAME FROM inserted),
facts (target, fact) AS (
    SELECT 'box_scores', 'stored' FROM box_scores
    UNION ALL
    SELECT CASE WHEN feed = 'nightly' THEN 'box_scores' WHEN phase = 'regular' THEN 'season_totals'
        ELSE 'playoff_totals' END, if(is_accepted, 'accepted', 'rejected')
    FROM ${report_lines} WHERE is_data AND feed <> 'archive'
    UNION ALL SELECT 'box_scores', if(player_id = -1, 'unmatched', 'added') FROM inserted
    UNION ALL SELECT 'season_totals', if(player_id = -1, 'unmatched', 'added')
    FROM ${season_totals_refresh}
    UNION ALL SELECT 'playoff_totals', if(player_id = -1, 'unmatched', 'added')
    FROM ${playoff_totals_refresh}
    UNION ALL SELECT 'advanced_stats', 'added'
    FROM (WITH box_scores AS (FROM grown) FROM ${advanced_stats})
)
SELECT target, count(*) FILTER (fact = 'stored') AS rows_before,
    count(*) FILTER (fact IN ('accepted', 'rejected')) AS data_lines,
    count(*) FILTER (fact = 'rejected') AS rejected_lines,
    count(*) FILTER (fact = 'unmatched') AS unmatched_rows,
    count(*) FILTER (fact IN ('stored', 'added', 'unmatched')) AS rows_after
FROM unnest(['box_scores', 'season_totals', 'playoff_totals', 'advanced_stats']) AS targets (target)
LEFT JOIN facts USING (target)
GROUP BY target
