WITH tested AS (
    SELECT 'stage_listings' AS dataset, * FROM @stage_listings
    UNION ALL BY NAME SELECT 'listing_fact' AS dataset, * FROM @listing_fact
    UNION ALL BY NAME SELECT 'consumer_inventory' AS dataset, * FROM @consumer_inventory
)
SELECT dataset, listing_id, count(*) AS occurrences, count(DISTINCT tested) AS variants
FROM tested
WHERE listing_id IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
