WITH RECURSIVE prices AS (
    SELECT upper(trim(make, ' ')) AS make, listing_price AS price, price_quality_status AS grade
    FROM @grade_price
    WHERE listing_price > 0 AND make NOT SIMILAR TO ' *'
),
passes (make, remaining) AS (
    SELECT make, list(price ORDER BY price) FROM prices GROUP BY make
    UNION
    SELECT make, [price FOR price IN remaining IF abs(ln(price) - mean) <= 3 * deviation + 1e-12]
    FROM (
        SELECT *, list_avg([ln(price) FOR price IN remaining]) AS mean,
                  list_stddev_pop([ln(price) FOR price IN remaining]) AS deviation
        FROM passes
    )
),
settled AS (
    SELECT make, min(len(remaining)) AS kept,
           max(remaining[1]) AS low_price, min(remaining[-1]) AS high_price
    FROM passes
    GROUP BY make
)
SELECT make, count(*) AS listings, kept, low_price, high_price,
       count(*) FILTER (grade = 'accepted' AND price NOT BETWEEN low_price AND high_price)
           AS accepted_but_clipped
FROM prices
JOIN settled USING (make)
GROUP BY make, kept, low_price, high_price
