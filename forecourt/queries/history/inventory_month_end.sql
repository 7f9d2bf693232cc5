WITH dated AS (
    SELECT *, date_trunc('month', posting_date)::DATE AS posted
    FROM @rank_listings
    WHERE posting_date IS NOT NULL
),
standing AS (
    SELECT month_start, vin, min(posted) AS first_month,
           arg_min_null(state, listing_rank) AS state, arg_min(listing_price, listing_rank) AS price
    FROM (SELECT DISTINCT posted AS month_start FROM dated)
    JOIN dated ON posted <= month_start
    GROUP BY month_start, vin
)
SELECT month_start, state, count(*) AS vehicles,
       count(*) FILTER (first_month = month_start) AS new_vehicles, avg(price) AS avg_price
FROM standing
GROUP BY month_start, state
