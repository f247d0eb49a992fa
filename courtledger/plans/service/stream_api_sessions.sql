WITH calls AS (
    SELECT *, epoch_us(called_at) - epoch_us(lag(called_at) OVER by_time) AS pause
    FROM (SELECT DISTINCT * FROM api_calls WHERE api_key IS NOT NULL)
    WINDOW by_time AS (PARTITION BY api_key ORDER BY called_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause >= 30 * 60 * 1000000) OVER (PARTITION BY api_key ORDER BY called_at)
            AS session_no
    FROM calls
)
SELECT api_key, min(called_at) AS session_start, max(called_at) AS session_end,
    count(*) AS calls, count(*) FILTER (route = '/nightly') AS nightly_calls
FROM numbered
GROUP BY api_key, session_no
