WITH players AS (FROM ${folded_roster} WHERE is_active),
spellings AS (
    SELECT DISTINCT player_name, split_part(player_name, ',', 1) AS surname,
        trim(split_part(player_name, ',', 2), ' ') AS given, string_split(given, ' ') AS pieces,
        CASE WHEN last_word IS NULL OR first_word IS NULL THEN NULL
            WHEN len(pieces) = 2 THEN pieces[1] || ' ' || surname || ' ' || pieces[2]
            ELSE given || ' ' || surname END AS display_name
    FROM ${keyed_lines}
    WHERE player_name IS NOT NULL
)
SELECT player_name, display_name, coalesce(min(whole.id), min(parts.id), -1) AS player_id,
    CASE WHEN count(whole.id) > 0 THEN 'full_name' WHEN count(parts.id) > 0 THEN 'first_last'
        ELSE 'none' END AS matched_by
FROM spellings
LEFT JOIN players AS whole ON whole.full_key = lower(strip_accents(display_name))
LEFT JOIN players AS parts
    ON parts.first_key = lower(strip_accents(pieces[1]))
    AND parts.last_key = if(display_name IS NULL, NULL, lower(strip_accents(surname)))
GROUP BY player_name, display_name
