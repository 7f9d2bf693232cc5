WITH cars AS (
    SELECT vin, upper(trim(COLUMNS(['make', 'model']), ' ')), year, mileage, listing_price
    FROM @consumer_inventory
)
SELECT car.vin,
       row_number() OVER (PARTITION BY car.vin
                          ORDER BY abs(peer.mileage - car.mileage), peer.vin)::INTEGER AS place,
       peer.vin AS peer_vin, abs(peer.mileage - car.mileage) AS mileage_gap,
       peer.listing_price - car.listing_price AS price_gap
FROM cars AS car
JOIN cars AS peer USING (make, model, year)
WHERE peer.vin != car.vin
QUALIFY place <= 3
