WITH calls AS (
    SELECT DISTINCT * FROM ${checked_calls} WHERE ip IS NOT NULL AND api_key IS NOT NULL
),
failed AS (
    SELECT ip, called_at,
        count(DISTINCT api_key) OVER (
            PARTITION BY ip ORDER BY utc_time RANGE INTERVAL 10 MINUTE PRECEDING
        ) AS burst
    FROM calls WHERE NOT is_valid
)
SELECT ip, min(called_at) FILTER (burst >= 20) AS first_alert, max(burst) AS peak_keys,
    count(*) AS failed_calls,
    (SELECT count(*) FROM calls WHERE calls.ip = failed.ip AND is_valid) AS valid_calls
FROM failed
GROUP BY ip
HAVING max(burst) >= 20
