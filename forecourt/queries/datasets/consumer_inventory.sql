SELECT * EXCLUDE (listing_rank)
FROM @rank_listings
WHERE listing_rank = 1
