SELECT search_id, vin, listing_id, car.make, car.model, year, listing_price, mileage, car.state
FROM saved_searches AS wish
JOIN @consumer_inventory AS car
  ON (wish.make IS NULL OR lower(trim(wish.make, ' ')) = lower(trim(car.make, ' ')))
 AND (wish.model IS NULL OR lower(trim(wish.model, ' ')) = lower(trim(car.model, ' ')))
 AND (wish.state IS NULL OR lower(trim(wish.state, ' ')) = lower(trim(car.state, ' ')))
 AND (min_price IS NULL OR listing_price >= min_price)
 AND (max_price IS NULL OR listing_price <= max_price)
 AND (max_mileage IS NULL OR mileage <= max_mileage)
