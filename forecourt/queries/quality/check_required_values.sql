WITH tested AS (
    SELECT 'stage_listings' AS dataset, 1 AS required, * FROM @stage_listings
    UNION ALL BY NAME SELECT 'listing_fact' AS dataset, 6 AS required, * FROM @listing_fact
    UNION ALL BY NAME SELECT 'consumer_inventory' AS dataset, 2 AS required, * FROM @consumer_inventory
)
SELECT dataset, column_name, listing_id, vin, listing_price, posting_date
FROM (
    SELECT *,
           unnest(['listing_id', 'listing_price', 'vin', 'make', 'mileage',
                   'record_resolution'][:required]) AS column_name,
           unnest([listing_id IS NULL, listing_price IS NULL, vin IS NULL, make IS NULL,
                   mileage IS NULL, record_resolution IS NULL][:required]) AS lacking
    FROM tested
)
WHERE lacking
