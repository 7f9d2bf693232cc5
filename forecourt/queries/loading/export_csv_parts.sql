FROM raw_listings
