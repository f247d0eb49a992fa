WITH calls AS (
    SELECT DISTINCT *, (SELECT min(key_id) FROM api_keys AS k WHERE k.api_key = c.api_key) AS key_id
    FROM ${checked_calls} AS c
),
paced AS (
    SELECT *, count(*) OVER (PARTITION BY key_id, date_trunc('minute', utc_time)) AS minute_calls
    FROM calls
)
SELECT utc_time::DATE AS call_day, key_id, email, count(*) AS calls,
    count(*) FILTER (route = '/nightly') AS nightly_calls,
    count(*) FILTER (route = '/accrued') AS accrued_calls,
    count(DISTINCT ip) AS ip_count, max(minute_calls) AS peak_minute_calls
FROM paced LEFT JOIN api_keys USING (key_id)
GROUP BY ALL
