WITH candidates AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY trust, fetched_at, source_id, page_no, line_no) AS id, *
    FROM (
        SELECT 1 AS trust, 'stored' AS source, id AS source_id, * EXCLUDE (id)
        FROM ${box_score_upsert}
        UNION ALL BY NAME
        SELECT if(feed = 'nightly', 2, 3) AS trust, feed AS source, report_id AS source_id, *
        FROM ${game_lines}
    )
    WHERE game_date IS NOT NULL AND team IS NOT NULL AND player_name IS NOT NULL
),
unsound AS (
    WITH box_scores AS (FROM candidates)
    SELECT id FROM ${box_score_audit} WHERE rule_name <> 'repeat'
),
chosen AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY game_date, team, player_name) AS candidate_count
    FROM (SELECT *, id NOT IN (FROM unsound) AS is_sound FROM candidates)
    QUALIFY row_number() OVER (
        PARTITION BY game_date, team, player_name ORDER BY is_sound DESC, id
    ) = 1
)
SELECT phase, game_date, team, opponent, player_name, source, source_id, is_sound, candidate_count,
    player_id, minutes_played, points_scored, def_rating, off_rating
FROM (WITH box_scores AS (FROM chosen) FROM ${linked_lines})
LEFT JOIN (
    WITH box_scores AS (FROM chosen) SELECT id, def_rating, off_rating FROM ${advanced_stats}
) USING (id)
