SELECT *,
       CASE WHEN listing_price IS NULL THEN 'missing'
            WHEN listing_price <= 0 THEN 'invalid_nonpositive'
            WHEN listing_price < 500 THEN 'suspiciously_low'
            WHEN listing_price > 1000000 THEN 'suspiciously_high'
            ELSE 'accepted' END AS price_quality_status,
       -- The reason that is shown for each grade.
       CASE price_quality_status
            WHEN 'missing' THEN 'Listing price is missing'
            WHEN 'invalid_nonpositive' THEN 'Price is zero or negative'
            WHEN 'suspiciously_low' THEN 'Price is below consumer inventory threshold'
            WHEN 'suspiciously_high' THEN 'Price exceeds plausible marketplace threshold'
            END AS price_quality_reason
FROM @repair_make_model
