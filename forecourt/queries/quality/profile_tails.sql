WITH graded AS @grade_mileage
SELECT 'listing_price' AS column_name, count(*) AS row_count,
       count(*) - count(listing_price) AS null_count,
       min(listing_price) AS min_value, max(listing_price) AS max_value,
       quantile_cont(listing_price, 0.5) AS p50, quantile_cont(listing_price, 0.9) AS p90,
       quantile_cont(listing_price, 0.99) AS p99, quantile_cont(listing_price, 0.999) AS p999
FROM graded
UNION ALL
SELECT 'mileage', count(*), count(*) - count(mileage), min(mileage), max(mileage),
       quantile_cont(mileage, 0.5), quantile_cont(mileage, 0.9),
       quantile_cont(mileage, 0.99), quantile_cont(mileage, 0.999)
FROM graded
