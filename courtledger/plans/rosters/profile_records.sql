-- The accepted records of the profile files, with their place in the file.
WITH files AS (FROM profile_files)
SELECT file_id, record_no, cells['person_id']::BIGINT AS player_id,
    cells['first_name'] AS first_name, cells['last_name'] AS last_name,
    cells['display_last_comma_first'] AS display_last_comma_first,
    try_cast(regexp_extract(cells['birthdate'], '^\d{4}-\d\d-\d\d$') AS DATE) AS birthdate,
    cells['school'] AS school, cells['country'] AS country, cells['height'] AS height,
    try_cast(regexp_extract(cells['weight'], '^\d{1,9}$') AS INT) AS weight,
    try_cast(regexp_extract(cells['season_exp'], '^\d{1,9}$') AS INT) AS seasons_experience,
    cells['jersey'] AS jersey, cells['position'] AS player_position,
    cells['rosterstatus'] AS roster_status, cells['team_abbreviation'] AS team_abbreviation,
    cells['team_city'] AS team_city,
    try_cast(regexp_extract(cells['from_year'], '^\d{1,9}$') AS INT) AS from_year,
    try_cast(regexp_extract(cells['to_year'], '^\d{1,9}$') AS INT) AS to_year,
    try_cast(regexp_extract(cells['draft_year'], '^\d{1,9}$') AS INT) AS draft_year
FROM ${csv_cells}
WHERE regexp_full_match(cells['person_id'], '\d{1,18}')
    AND list_has_all(map_keys(cells), [
        'first_name', 'last_name', 'display_last_comma_first', 'birthdate', 'school', 'country',
        'height', 'weight', 'season_exp', 'jersey', 'position', 'rosterstatus',
        'team_abbreviation', 'team_city', 'from_year', 'to_year', 'draft_year'
    ])
