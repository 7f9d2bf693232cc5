SELECT posting_date::DATE AS posting_day, upper(state) AS state, count(*) AS listings,
       count(*) FILTER (coalesce(vin, '') SIMILAR TO ' *') AS missing_vin,
       count(*) FILTER (coalesce(price, 0) NOT BETWEEN 500 AND 1000000) AS bad_price,
       count(*) FILTER (coalesce(odometer, -1) NOT BETWEEN 0 AND 999998) AS bad_mileage,
       count(*) FILTER (loaded_at > posting_date + INTERVAL 48 HOURS) AS late_rows
FROM raw_listings
GROUP BY 1, 2
