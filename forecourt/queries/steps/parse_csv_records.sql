WITH cut AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS pieces
    FROM listing_csv_records
    WHERE record_no != 0
),
unquoted AS (
    SELECT *,
           len(pieces) = 20 AND array_to_string(pieces, ',') = csv_text AS well_formed,
           [nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN pieces IF well_formed] AS f
    FROM cut
),
shaped AS (
    SELECT *,
           [regexp_extract(field, '^(-?\d+)(\.0)?$', 1) FOR field IN f] AS whole,
           [regexp_extract(field, '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') FOR field IN f] AS fractional,
           regexp_extract(f[16], '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)'
                                 || '([-+])([01]\d|2[0-3])([0-5]\d)$',
                          ['clock', 'sign', 'hh', 'mm']) AS posted
    FROM unquoted
)
SELECT record_id, file_name, record_no,
       try_cast(whole[1] AS BIGINT) AS id, try_cast(whole[2] AS BIGINT) AS price,
       f[3] AS vin, f[4] AS manufacturer, f[5] AS model,
       try_cast(whole[6] AS INTEGER) AS year, try_cast(whole[7] AS BIGINT) AS odometer,
       f[8] AS fuel, f[9] AS transmission, f[10] AS drive, f[11] AS paint_color, f[12] AS condition,
       f[13] AS title_status, f[14] AS image_url, f[15] AS description,
       try_cast(if(posted.clock LIKE '0000%', NULL, posted.clock) AS TIMESTAMP)
           - to_hours(try_cast(posted.sign || posted.hh AS INTEGER))
           - to_minutes(try_cast(posted.sign || posted.mm AS INTEGER)) AS posting_date,
       f[17] AS region, f[18] AS state,
       try_cast(fractional[19] AS DOUBLE) AS lat, try_cast(fractional[20] AS DOUBLE) AS long,
       if(well_formed, NULL, csv_text) AS rejected_text,
       list_count([id, price, year, odometer, epoch(posting_date), lat, long])
           < list_count([f[1], f[2], f[6], f[7], f[16], f[19], f[20]]) AS has_unreadable_value
FROM shaped
