SELECT date_trunc('hour', utc_time) AT TIME ZONE 'UTC' AS hour_start, route,
    count(*) FILTER (is_valid) AS valid_calls,
    count(api_key) FILTER (NOT is_valid) AS invalid_calls,
    count(*) - count(api_key) AS missing_key_calls
FROM (SELECT DISTINCT * FROM ${checked_calls})
GROUP BY ALL
