-- Brute force. DuckDB counts edits in bytes, so this holds for names that fold to ASCII.
WITH RECURSIVE spellings AS (
    SELECT player_name, count(*) AS line_count
    FROM box_scores WHERE player_name IS NOT NULL GROUP BY ALL
),
forms AS (
    SELECT DISTINCT player_name, team, replace(lower(strip_accents(player_name)), ' ', '') AS plain
    FROM box_scores
),
links AS MATERIALIZED (
    SELECT DISTINCT a.player_name AS source, b.player_name AS target
    FROM forms AS a JOIN forms AS b USING (team)
    WHERE levenshtein(a.plain, b.plain) <= 1
),
reach AS (
    SELECT player_name, player_name AS other FROM spellings
    UNION
    SELECT player_name, target FROM reach JOIN links ON source = other
)
SELECT own.player_name, own.line_count,
    first(other ORDER BY member.line_count DESC, other) AS preferred_name, count(*) AS group_size
FROM spellings AS own
JOIN reach USING (player_name)
JOIN spellings AS member ON member.player_name = other
GROUP BY ALL
