WITH sightings AS (
    SELECT listing_id, coalesce(trim(vin, ' '), '') AS vin, year, mileage,
           lower(trim(COLUMNS(['make', 'model']), ' '))
    FROM @grade_mileage
    WHERE listing_id IS NOT NULL
      AND model_quality_status = 'accepted' AND mileage_quality_status = 'accepted'
)
SELECT lacking.listing_id, count(DISTINCT known.vin) AS candidates,
       if(candidates = 1, min(known.vin), NULL) AS suggested_vin
FROM sightings AS lacking
JOIN sightings AS known USING (year, mileage, make, model)
WHERE lacking.vin = '' AND length(known.vin) = 17 AND replace(known.vin, known.vin[1], '') != ''
GROUP BY lacking.listing_id
