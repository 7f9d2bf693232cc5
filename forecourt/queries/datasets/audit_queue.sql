SELECT * REPLACE (coalesce(approval_status, 'pending') AS approval_status)
FROM @keep_flagged AS flagged
LEFT JOIN listing_reviews USING (listing_id)
