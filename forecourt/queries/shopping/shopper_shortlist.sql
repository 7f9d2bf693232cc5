SELECT search_id,
       row_number() OVER (PARTITION BY search_id
                          ORDER BY hit.year DESC, hit.mileage, hit.listing_price, hit.vin
       )::INTEGER AS place,
       hit.vin, hit.year, hit.mileage, hit.listing_price, monthly_payment
FROM @search_inventory AS hit
JOIN saved_searches AS wish USING (search_id)
LEFT JOIN @affordable_inventory AS fits ON fits.vin = hit.vin AND fits.scenario_id = wish.scenario_id
WHERE wish.scenario_id IS NULL OR fits.vin IS NOT NULL
QUALIFY place <= 10
