SELECT * EXCLUDE (record_no) FROM ${profile_records}
