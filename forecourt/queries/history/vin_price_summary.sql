SELECT vin, count(*) AS listing_count, avg(listing_price) AS avg_price,
       min(listing_price) AS min_price, max(listing_price) AS max_price,
       arg_max(listing_price, listing_rank) AS first_price,
       arg_min(listing_price, listing_rank) AS latest_price,
       min(posting_date) AS first_posted, max(posting_date) AS last_posted
FROM @rank_listings
GROUP BY vin
