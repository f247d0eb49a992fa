SELECT *, NULL::BIGINT AS file_id FROM roster
UNION ALL BY NAME
SELECT * EXCLUDE (record_no) FROM ${csv_mapped_import}
