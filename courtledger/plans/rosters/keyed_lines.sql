-- The box scores with the two words of each name, as given and as they are compared.
SELECT *,
    nullif(regexp_extract(split_part(player_name, ',', 1), '[^\s\v]+'), '') AS last_word,
    nullif(regexp_extract(split_part(player_name, ',', 2), '[^\s\v]+'), '') AS first_word,
    lower(strip_accents(last_word)) AS last_key, lower(strip_accents(first_word)) AS first_key
FROM box_scores
