SELECT api_key, count(*) AS estimated_calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM api_calls
WHERE api_key IS NOT NULL
GROUP BY api_key
QUALIFY 1000 * estimated_calls >= total_calls
