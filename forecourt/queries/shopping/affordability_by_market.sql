SELECT scenario_id, state, count(*) AS vehicles, count(fits.vin) AS affordable,
       affordable / vehicles AS affordable_share,
       max(fits.listing_price) AS highest_price, median(fits.mileage) AS median_mileage
FROM @loan_quotes
JOIN @consumer_inventory USING (vin)
LEFT JOIN @affordable_inventory AS fits USING (scenario_id, vin)
GROUP BY scenario_id, state
