WITH in_force AS @latest_review_per_listing
FROM (WITH listing_reviews AS (FROM in_force) FROM @consumer_inventory)
