WITH newest AS (
    SELECT id, full_name, first_name, last_name, is_active, file_id
    FROM ${csv_mapped_import} JOIN roster_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, file_id DESC, record_no DESC
    ) = 1
)
SELECT *, if(id IN (SELECT id FROM roster), 'replaced', 'inserted') AS change_type FROM newest
UNION ALL
SELECT *, NULL, 'kept'
FROM roster
WHERE id NOT IN (SELECT id FROM newest)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY is_active DESC NULLS LAST, full_name NULLS LAST, first_name NULLS LAST,
        last_name NULLS LAST
) = 1
