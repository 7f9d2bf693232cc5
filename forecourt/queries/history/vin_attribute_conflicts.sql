WITH listings AS (
    SELECT vin, year, nullif(upper(trim(make, ' ')), '') AS make FROM @listing_fact
)
SELECT vin, count(*) AS listing_count, count(DISTINCT make) AS makes, count(DISTINCT year) AS years,
       first(make ORDER BY of_make DESC, make) AS top_make, max(of_make) AS top_make_rows
FROM (SELECT *, count(make) OVER (PARTITION BY vin, make) AS of_make FROM listings)
GROUP BY vin
HAVING makes > 1 OR years > 1
