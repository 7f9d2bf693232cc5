SELECT vin, listing_rank, shown.make, shown.model, shown.listing_id AS current_listing_id,
       shown.listing_price AS current_price, past.listing_id, past.listing_price, past.mileage,
       past.posting_date, past.region, past.record_resolution
FROM @consumer_inventory AS shown
JOIN @rank_listings AS past USING (vin)
