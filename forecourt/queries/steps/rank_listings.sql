SELECT *,
       count(*) OVER (PARTITION BY vin) + 1 - row_number() OVER (
           PARTITION BY vin
           ORDER BY posting_date NULLS FIRST, listing_id NULLS FIRST, listing_price NULLS FIRST,
                    make NULLS FIRST, model NULLS FIRST, year NULLS FIRST, mileage NULLS FIRST,
                    fuel_type NULLS FIRST, transmission NULLS FIRST, drivetrain NULLS FIRST,
                    exterior_color NULLS FIRST, vehicle_condition NULLS FIRST,
                    title_status NULLS FIRST, region NULLS FIRST, state NULLS FIRST,
                    latitude NULLS FIRST, longitude NULLS FIRST, record_resolution
       ) AS listing_rank
FROM @listing_fact
