SELECT scenario_id, vin, listing_id, make, model, year, mileage, car.listing_price, monthly_payment
FROM @loan_quotes
JOIN financing_scenarios USING (scenario_id)
JOIN @consumer_inventory AS car USING (vin)
WHERE monthly_payment <= monthly_budget AND NOT isnan(monthly_budget)
