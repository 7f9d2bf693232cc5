SELECT vin, posting_date AS valid_from,
       lead(posting_date) OVER (PARTITION BY vin ORDER BY posting_date) AS valid_to,
       listing_id, listing_price, mileage, valid_to IS NULL AS is_current
FROM (
    FROM @rank_listings
    WHERE posting_date IS NOT NULL
    QUALIFY listing_rank = min(listing_rank) OVER (PARTITION BY vin, posting_date)
)
