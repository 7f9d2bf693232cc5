SELECT listing_id, listing_price, vin, make, model, year, mileage, fuel_type, transmission,
       drivetrain, exterior_color, vehicle_condition, title_status, posting_date, region, state,
       latitude, longitude, COLUMNS('_quality_'),
       (coalesce(vin, '') SIMILAR TO ' *')::INTEGER AS has_vin_issue,
       (coalesce(make, '') SIMILAR TO ' *')::INTEGER AS has_make_issue,
       (model_quality_status != 'accepted')::INTEGER AS has_model_issue,
       (price_quality_status != 'accepted')::INTEGER AS has_price_issue,
       (mileage_quality_status != 'accepted')::INTEGER AS has_mileage_issue
FROM @grade_mileage
