WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_listings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (value SIMILAR TO ' *'), NULL) AS blank_count,
       if(column_type = 'VARCHAR', max(length(value)), NULL) AS max_length
FROM (DESCRIBE raw_listings)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
