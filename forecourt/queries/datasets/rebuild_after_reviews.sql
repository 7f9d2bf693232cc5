WITH early AS (FROM listing_reviews WHERE reviewed_at < DATE '2024-07-01'),
earlier AS (WITH listing_reviews AS (FROM early) FROM @consumer_inventory),
later AS @consumer_inventory
SELECT vin,
       if(earlier.vin IS NULL, 'added', 'changed') AS change_type,
       earlier.listing_id AS old_listing_id,
       earlier.listing_price AS old_price,
       changed.listing_id AS new_listing_id,
       changed.listing_price AS new_price,
       changed.record_resolution
FROM (FROM later EXCEPT FROM earlier) AS changed
LEFT JOIN earlier USING (vin)
