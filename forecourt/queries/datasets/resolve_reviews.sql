SELECT listing_id, listing_price, vin, make, model, year, mileage, fuel_type, transmission,
       drivetrain, exterior_color, vehicle_condition, title_status, posting_date, region, state,
       latitude, longitude, approval_status, review_notes, reviewed_at,
       CASE WHEN model IS NULL OR trim(model, ' ') = '' THEN 'missing'
            -- The placeholders that sellers type, then the first characters of sales talk.
            WHEN upper(trim(model, ' ')) IN ('-', '--', '/', 'N/A', 'NA', 'NONE', 'UNKNOWN')
                 OR left(trim(model, ' '), 1) IN ('$', '*', '/', '(') THEN 'invalid'
            ELSE 'accepted' END AS resolved_model_quality_status,
       CASE WHEN listing_price IS NULL THEN 'missing'
            WHEN listing_price <= 0 THEN 'invalid_nonpositive'
            WHEN listing_price < 500 THEN 'suspiciously_low'
            WHEN listing_price > 1000000 THEN 'suspiciously_high'
            ELSE 'accepted' END AS resolved_price_quality_status,
       CASE WHEN mileage IS NULL THEN 'missing'
            WHEN mileage < 0 THEN 'invalid'
            WHEN mileage >= 1000000 THEN 'suspicious'
            ELSE 'accepted' END AS resolved_mileage_quality_status
FROM @apply_corrections
