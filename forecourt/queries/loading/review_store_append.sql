SELECT * REPLACE (coalesce(approval_status, 'pending') AS approval_status)
FROM listing_reviews
