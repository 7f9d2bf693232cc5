FROM listing_reviews
