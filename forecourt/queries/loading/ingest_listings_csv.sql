SELECT * EXCLUDE (record_id, file_name, record_no, rejected_text, has_unreadable_value)
FROM @parse_csv_records
WHERE rejected_text IS NULL
