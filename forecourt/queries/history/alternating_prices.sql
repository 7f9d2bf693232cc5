WITH numbered AS (
    SELECT vin, posting_date, listing_price,
           row_number() OVER (PARTITION BY vin ORDER BY newest_first DESC) AS n
    FROM (
        SELECT * EXCLUDE (listing_rank), min(listing_rank) AS newest_first
        FROM @rank_listings
        WHERE posting_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT a.vin, count(*) AS alternations,
       min(least(a.listing_price, b.listing_price)) AS low_price,
       max(greatest(a.listing_price, b.listing_price)) AS high_price,
       min(a.posting_date) AS first_posted, max(c.posting_date) AS last_posted
FROM numbered AS a
JOIN numbered AS b ON b.vin = a.vin AND b.n = a.n + 1
JOIN numbered AS c ON c.vin = a.vin AND c.n = a.n + 2
WHERE a.listing_price = c.listing_price AND a.listing_price != b.listing_price
  AND c.posting_date <= a.posting_date + INTERVAL 168 HOURS
GROUP BY a.vin
