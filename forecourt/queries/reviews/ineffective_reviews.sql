FROM (
    SELECT listing_id, approval_status, reviewed_at,
           CASE WHEN listing_id IS NULL THEN 'no_listing_id'
                WHEN listing_id IN (SELECT id FROM raw_listings) IS NOT TRUE THEN 'unknown_listing'
                WHEN listing_id IN (SELECT listing_id FROM @stage_listings) IS NOT TRUE
                    THEN 'excluded_title'
                WHEN listing_id IN (SELECT listing_id FROM @audit_queue) IS NOT TRUE
                    THEN 'not_flagged'
                WHEN approval_status NOT IN ('pending', 'approved', 'updated', 'rejected')
                    THEN 'unknown_status'
           END AS reason
    FROM listing_reviews
)
WHERE reason IS NOT NULL
