SELECT vin, row_number() OVER oldest_first AS observation_no, listing_id, posting_date,
       listing_price, lag(listing_price) OVER oldest_first AS previous_price,
       listing_price - previous_price AS price_change
FROM @rank_listings
WINDOW oldest_first AS (PARTITION BY vin ORDER BY listing_rank DESC)
