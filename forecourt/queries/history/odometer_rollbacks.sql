SELECT vin, posting_date, mileage, max(listing_id) AS listing_id,
       max(mileage) OVER (PARTITION BY vin ORDER BY posting_date
                          RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS earlier_mileage,
       earlier_mileage - mileage AS miles_lost
FROM @listing_fact
WHERE posting_date IS NOT NULL
GROUP BY vin, posting_date, mileage
QUALIFY miles_lost > 1000
