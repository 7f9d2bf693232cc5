WITH cars AS (
    SELECT vin, listing_id, state, region, latitude, longitude,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
                    AND NOT (latitude = 0 AND longitude = 0), false) AS usable
    FROM @consumer_inventory
),
centres AS (
    SELECT state, region, median(latitude) AS lat, median(longitude) AS long
    FROM cars
    WHERE usable
    GROUP BY ALL
)
SELECT cars.* EXCLUDE (usable),
       CASE WHEN isnan(latitude + longitude) THEN 'market_centre'
            WHEN (abs(longitude) <= 90 AND abs(latitude) <= 180) IS NOT TRUE THEN 'market_centre'
            WHEN sin(radians(longitude)) * sin(radians(lat))
                 + cos(radians(longitude)) * cos(radians(lat)) * cos(radians(latitude - long))
                 >= cos(300 / 6371) THEN 'swapped'
            ELSE 'market_centre' END AS basis,
       if(basis = 'swapped', longitude, lat) AS suggested_latitude,
       if(basis = 'swapped', latitude, long) AS suggested_longitude
FROM cars
JOIN centres USING (state, region)
WHERE NOT usable
