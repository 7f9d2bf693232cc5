SELECT * REPLACE (coalesce(approval_status, 'pending') AS approval_status)
FROM @grade_mileage AS graded
LEFT JOIN listing_reviews USING (listing_id)
