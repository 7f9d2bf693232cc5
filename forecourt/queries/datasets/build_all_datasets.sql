WITH published AS (
    SELECT 1 AS step, listing_id, vin, listing_price FROM @stage_listings
    UNION ALL SELECT 2, listing_id, vin, listing_price FROM @repair_make_model
    UNION ALL SELECT 3, listing_id, vin, listing_price FROM @grade_price
    UNION ALL SELECT 4, listing_id, vin, listing_price FROM @grade_mileage
    UNION ALL SELECT 5, listing_id, vin, listing_price FROM @audit_queue
    UNION ALL SELECT 6, listing_id, vin, listing_price FROM @quarantine_rejected
    UNION ALL SELECT 7, listing_id, vin, listing_price FROM @resolve_reviews
    UNION ALL SELECT 8, listing_id, vin, listing_price FROM @listing_fact
    UNION ALL SELECT 9, listing_id, vin, listing_price FROM @consumer_inventory
)
SELECT dataset,
       count(published.step) AS row_count,
       count(DISTINCT listing_id) AS listing_ids,
       count(DISTINCT vin) AS vins,
       coalesce(sum(listing_price), 0)::BIGINT AS price_total
FROM (
    VALUES (1, 'stage_listings'), (2, 'repair_make_model'), (3, 'grade_price'),
           (4, 'grade_mileage'), (5, 'audit_queue'), (6, 'quarantine_rejected'),
           (7, 'resolve_reviews'), (8, 'listing_fact'), (9, 'consumer_inventory')
) AS steps (step, dataset)
LEFT JOIN published USING (step)
GROUP BY dataset
