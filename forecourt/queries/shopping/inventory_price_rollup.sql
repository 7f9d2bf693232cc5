SELECT ['year', 'model', 'make', 'all'][1 + bit_count(grouping(make, model, year))] AS grain,
       make, model, year, count(*) AS vehicles,
       min(listing_price) AS min_price, max(listing_price) AS max_price,
       avg(listing_price) AS avg_price, median(listing_price) AS median_price,
       avg(mileage) AS avg_mileage
FROM (
    SELECT upper(trim(COLUMNS(['make', 'model']), ' ')), year, listing_price, mileage
    FROM @consumer_inventory
)
GROUP BY ROLLUP (make, model, year)
HAVING count(*) > 0
