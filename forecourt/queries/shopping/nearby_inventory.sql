SELECT search_id, vin, listing_id, listing_price,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(car.latitude - wish.latitude) / 2) ** 2
           + cos(radians(car.latitude)) * cos(radians(wish.latitude))
             * sin(radians(car.longitude - wish.longitude) / 2) ** 2))) AS distance_km
FROM (FROM saved_searches WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS wish
JOIN (FROM @consumer_inventory WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS car
  ON NOT isnan(radius_km)
WHERE distance_km <= radius_km
