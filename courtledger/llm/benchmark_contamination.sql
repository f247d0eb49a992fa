WITH worded AS MATERIALIZED (
    SELECT * EXCLUDE (text),
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text, true AS is_document FROM documents UNION ALL BY NAME FROM benchmark)
),
windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, width,
        unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT *, least(len(words), 13) AS width FROM worded WHERE is_document IS NULL)
    WHERE width > 0
),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
        unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
        FROM worded WHERE is_document
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word_no
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE is_document
