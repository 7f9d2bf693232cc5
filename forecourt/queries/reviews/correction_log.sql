SELECT *, field_name != 'title_status' AS applied
FROM (
    SELECT listing_id, reviewed_at,
           unnest(['vin', 'make', 'model', 'listing_price', 'mileage', 'title_status']) AS field_name,
           unnest([vin, make, model, listing_price::TEXT, mileage::TEXT, title_status]) AS old_value,
           unnest([corrected_vin, corrected_make, corrected_model, corrected_listing_price::TEXT,
                   corrected_mileage::TEXT, corrected_title_status]) AS new_value
    FROM @audit_queue
    WHERE approval_status = 'updated'
)
WHERE new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value
