SELECT * EXCLUDE (image_url, description, loaded_at)
         RENAME (id AS listing_id, price AS listing_price, manufacturer AS make,
                 odometer AS mileage, fuel AS fuel_type, drive AS drivetrain,
                 paint_color AS exterior_color, condition AS vehicle_condition,
                 lat AS latitude, long AS longitude)
FROM raw_listings
