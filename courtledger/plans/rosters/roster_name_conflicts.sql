WITH lines AS (SELECT last_key, first_key, count(*) AS lines FROM ${keyed_lines} GROUP BY ALL)
SELECT last_key, first_key, list(DISTINCT id ORDER BY id) AS player_ids, min(id) AS chosen_id,
    coalesce(max(lines), 0) AS line_count
FROM ${folded_roster} LEFT JOIN lines USING (last_key, first_key)
WHERE is_active AND last_key IS NOT NULL AND first_key IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT id) > 1
