WITH merged AS MATERIALIZED ${roster_merge},
profiles AS (
    SELECT player_id, birthdate, country, player_position, jersey
    FROM ${profile_records} JOIN profile_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY received_at DESC, file_id DESC, record_no DESC
    ) = 1
),
played AS MATERIALIZED (
    FROM ${counted_lines}
    JOIN (
        WITH roster AS (SELECT * REPLACE (true AS is_active) FROM merged)
        FROM ${resolve_with_fallback}
    ) USING (player_name)
    WHERE game_date IS NOT NULL AND team IS NOT NULL AND matched_by <> 'none'
),
last_lines AS (
    SELECT player_id, game_date AS last_game, team AS last_team FROM played
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, id DESC) = 1
),
careers AS (
    SELECT player_id,
        list(struct_pack(season, phase, team, games, minutes, points) ORDER BY season, phase, team)
            AS career
    FROM (
        SELECT player_id, season, phase, team, count(*) AS games, sum(mp)::BIGINT AS minutes,
            sum(pts)::BIGINT AS points
        FROM played GROUP BY ALL
    )
    GROUP BY player_id
)
SELECT player_id, full_name, is_active, birthdate, country, player_position, jersey,
    last_game, last_team, coalesce(career, []) AS career
FROM (SELECT id AS player_id, full_name, is_active FROM merged)
LEFT JOIN profiles USING (player_id)
LEFT JOIN last_lines USING (player_id)
LEFT JOIN careers USING (player_id)
