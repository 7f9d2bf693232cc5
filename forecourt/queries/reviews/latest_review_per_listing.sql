SELECT * REPLACE (coalesce(approval_status, 'pending') AS approval_status)
FROM (
    FROM listing_reviews
    WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id
        ORDER BY reviewed_at DESC, approval_status DESC, corrected_vin DESC, corrected_make DESC,
                 corrected_model DESC, corrected_listing_price DESC, corrected_mileage DESC,
                 corrected_title_status DESC, review_notes DESC
    ) = 1
)
