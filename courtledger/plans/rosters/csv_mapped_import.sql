WITH files AS (FROM roster_files)
SELECT file_id, record_no, cells['id']::BIGINT AS id, cells['full_name'] AS full_name,
    cells['first_name'] AS first_name, cells['last_name'] AS last_name,
    lower(cells['is_active']) IN ('1', 'true') AS is_active
FROM ${csv_cells}
WHERE list_has_all(map_keys(cells), ['id', 'full_name', 'first_name', 'last_name', 'is_active'])
    AND regexp_full_match(cells['id'], '\d{1,18}')
    AND coalesce(lower(cells['is_active']), '0') IN ('0', '1', 'true', 'false')
