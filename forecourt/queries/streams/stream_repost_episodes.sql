WITH postings AS (
    SELECT upper(trim(vin, ' ')) AS vin, posting_date, price
    FROM raw_listings
    WHERE vin NOT SIMILAR TO ' *' AND posting_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (posting_date > previous + INTERVAL 336 HOURS)
                  OVER (PARTITION BY vin ORDER BY posting_date) AS episode
    FROM (
        SELECT *, lag(posting_date) OVER (PARTITION BY vin ORDER BY posting_date) AS previous
        FROM postings
    )
)
SELECT vin, min(posting_date) AS first_posted, max(posting_date) AS last_posted,
       count(*) AS postings, min(price) FILTER (price > 0) AS min_price,
       max(price) FILTER (price > 0) AS max_price
FROM numbered
GROUP BY vin, episode
