-- The roster with its names as they are compared.
SELECT *, lower(strip_accents(full_name)) AS full_key,
    lower(strip_accents(last_name)) AS last_key, lower(strip_accents(first_name)) AS first_key
FROM roster
