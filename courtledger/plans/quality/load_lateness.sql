WITH delays AS (
    SELECT game_date, make_timestamp(epoch_us(loaded_at))::DATE AS load_day,
        (load_day - game_date)::INT AS delay
    FROM box_scores
    WHERE game_date IS NOT NULL
)
SELECT game_date, count(*) AS line_count, count(*) FILTER (delay > 1) AS late_lines,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay, count(DISTINCT load_day) AS load_days
FROM delays
GROUP BY game_date
