-- Every line of the three feeds, cut into the texts `f` of its layout's fields and checked.
WITH texts AS (
    SELECT 'nightly' AS feed, report_id, league_id, fetched_at, raw_text FROM nightly_reports
    UNION ALL SELECT 'totals', report_id, league_id, fetched_at, raw_text FROM totals_reports
    UNION ALL SELECT 'archive', file_id, NULL, NULL, regexp_replace(raw_text, '^[^\n]*\n?', '')
    FROM archive_reports
),
pages AS (
    SELECT * EXCLUDE (raw_text, pieces), unnest(pieces) AS page,
        generate_subscripts(pieces, 1)::INT AS page_no
    FROM (
        SELECT *, string_split(replace(raw_text, e'\r\n', e'\n'), e'\n\n\n\n') AS pieces FROM texts
    )
),
lines AS (
    SELECT * EXCLUDE (page, pieces), unnest(pieces) AS line,
        generate_subscripts(pieces, 1)::INT AS line_no
    FROM (
        SELECT *, string_split(page, e'\n') AS pieces,
            if(regexp_matches(page, '^[\s\v]*PLAYOFFS / INCLUDES GAMES OF '), 'playoffs', 'regular')
                AS phase
        FROM pages
        WHERE regexp_matches(page, '[^\s\v]')
    )
),
-- Each layout's field widths, and which fields are its name, its first count and its decimals.
layouts (layout, widths, name_field, first_count, decimals) AS (VALUES
    ('games', [11, 4, 4, 25, 7, 2, 5, 3, 4, 4, 5, 3, 4, 4, 4, 4, 5, 4, 3, 5, 3, 4, 4], 4, 6, []),
    ('regular',
        [6, 4, 4, 38, 3, 3, 6, 5, 6, 6, 5, 5, 6, 5, 5, 6, 5, 5, 5, 5, 5, 5, 5, 5, 5, 6, 5, 3],
        4, 5, [10, 13, 16, 27]),
    ('playoffs',
        [7, 6, 4, 4, 24, 32, 2, 5, 6, 5, 5, 4, 7, 4, 5, 5, 4, 6, 6, 4, 4, 6, 4, 6, 5, 3], 5, 7, [])
),
cut AS (
    SELECT *,
        list_transform(widths, lambda width, i:
            nullif(trim(substr(line, starts[i], width), ' '), '')
        ) AS f
    FROM lines
    JOIN (
        SELECT *, list_transform(widths, lambda width, i: (list_sum(widths[:i]) - width + 1)::INT)
            AS starts
        FROM layouts
    ) ON layout = if(feed = 'totals', phase, 'games')
)
SELECT feed, report_id, league_id, fetched_at, page_no, line_no, phase, line, f,
    NOT contains(line, 'INCLUDES GAMES OF ')
        AND regexp_matches(substr(line, starts[first_count]), '(^|[\s\v])\d+([\s\v]|$)') AS is_data,
    CASE WHEN regexp_full_match(f[1], '\d\d?/\d\d?/\d{4}') AND f[1] NOT LIKE '%/0000'
        THEN try_strptime(f[1], '%m/%d/%Y')::DATE END AS game_date,
    CASE WHEN layout = 'games' AND game_date IS NULL THEN 'bad_date'
        WHEN (
            regexp_matches(split_part(f[name_field], ',', 1), '[^\s\v]')
            AND regexp_matches(split_part(f[name_field], ',', 2), '[^\s\v]')
        ) IS NOT TRUE THEN 'bad_name'
        WHEN list_bool_or(list_transform(f, lambda text, i:
            i >= first_count AND NOT list_contains(decimals, i)
            AND regexp_full_match(text, '\d+') IS NOT TRUE
        )) THEN 'bad_count'
    END AS reason,
    is_data AND reason IS NULL AS is_accepted
FROM cut
