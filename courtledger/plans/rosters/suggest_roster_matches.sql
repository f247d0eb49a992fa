-- Brute force. DuckDB counts edits in bytes, so this holds for names that fold to ASCII.
WITH missed AS (
    SELECT player_name, lower(strip_accents(display_name)) AS wanted
    FROM ${resolve_with_fallback}
    WHERE matched_by = 'none' AND display_name IS NOT NULL
),
closest AS (
    SELECT player_name, id, levenshtein(wanted, full_key)::INT AS distance
    FROM missed, ${folded_roster}
    WHERE is_active AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY player_name)
)
SELECT player_name, min(id) AS suggested_id, distance, count(DISTINCT id) AS candidate_count
FROM missed LEFT JOIN closest USING (player_name)
GROUP BY ALL
