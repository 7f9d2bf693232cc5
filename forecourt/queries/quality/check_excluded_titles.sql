FROM (
    SELECT 'raw_listings' AS dataset, listing_id, title_status FROM @normalize_case
    UNION ALL SELECT 'stage_listings', listing_id, title_status FROM @stage_listings
    UNION ALL SELECT 'consumer_inventory', listing_id, title_status FROM @consumer_inventory
)
WHERE title_status IN ('Missing', 'Parts Only', 'Salvage')
