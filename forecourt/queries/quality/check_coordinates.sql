SELECT vin, listing_id, latitude, longitude
FROM @consumer_inventory
WHERE abs(latitude) > 90 OR abs(longitude) > 180
