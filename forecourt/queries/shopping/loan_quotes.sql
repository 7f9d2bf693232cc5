SELECT vin, scenario_id, listing_price,
       greatest(listing_price - down_payment, 0) AS principal,
       floor(0.5 + if(annual_rate = 0,
                      100 * principal / term_months,
                      100 * principal * (annual_rate / 12)
                          / (1 - pow(1 + annual_rate / 12, -term_months)))) / 100 AS monthly_payment
FROM @consumer_inventory
JOIN financing_scenarios
  ON down_payment >= 0 AND annual_rate >= 0 AND isfinite(annual_rate) AND term_months >= 1
