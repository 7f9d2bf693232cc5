WITH stored AS (SELECT * EXCLUDE (loaded_at) FROM @latest_load_per_listing),
delivered AS (
    SELECT * EXCLUDE (record_id, file_name, record_no, rejected_text, has_unreadable_value)
    FROM @parse_csv_records
    WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
),
changed AS (FROM delivered EXCEPT FROM stored)
SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (id)
