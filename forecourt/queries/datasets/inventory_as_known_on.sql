WITH loaded AS (FROM raw_listings WHERE loaded_at < DATE '2024-10-01'),
entered AS (FROM listing_reviews WHERE reviewed_at < DATE '2024-10-01')
FROM (
    WITH raw_listings AS (FROM loaded), listing_reviews AS (FROM entered)
    FROM @consumer_inventory
)
