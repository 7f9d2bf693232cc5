WITH placed AS (
    SELECT cells_per_degree, listing_price, upper(trim(make, ' ')) AS make,
           floor(latitude * cells_per_degree)::INTEGER AS cell_y,
           floor(longitude * cells_per_degree)::INTEGER AS cell_x
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM @consumer_inventory)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS vehicles, avg(listing_price) AS avg_price,
       first(make ORDER BY of_make DESC, make) AS top_make
FROM (
    SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, make) AS of_make
    FROM placed
)
GROUP BY ALL
