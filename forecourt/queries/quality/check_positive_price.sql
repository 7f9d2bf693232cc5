FROM (
    SELECT 'stage_listings' AS dataset, listing_id, listing_price FROM @stage_listings
    UNION ALL SELECT 'consumer_inventory', listing_id, listing_price FROM @consumer_inventory
)
WHERE listing_price <= 0
