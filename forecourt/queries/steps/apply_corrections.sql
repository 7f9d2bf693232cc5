WITH reviewed AS @select_reviewed
SELECT * REPLACE (coalesce(corrected_vin, vin) AS vin,
                  coalesce(corrected_make, make) AS make,
                  coalesce(corrected_model, model) AS model,
                  coalesce(corrected_listing_price, listing_price) AS listing_price,
                  coalesce(corrected_mileage, mileage) AS mileage)
FROM reviewed
WHERE approval_status = 'updated'
UNION ALL
FROM reviewed
WHERE approval_status = 'approved'
