WITH cutoffs AS (
    SELECT 'price_low' AS rule_name, unnest([100, 500, 1000])::BIGINT AS threshold
    UNION ALL SELECT 'price_high', unnest([100000, 250000, 1000000])
    UNION ALL SELECT 'mileage_high', unnest([300000, 500000, 999999, 1000000])
),
per_vehicle AS (
    SELECT rule_name, threshold, vin, count(*) AS listings,
           count(*) FILTER (CASE rule_name WHEN 'price_low' THEN listing_price < threshold
                                           WHEN 'price_high' THEN listing_price > threshold
                                           ELSE mileage >= threshold END) AS flagged
    FROM cutoffs
    LEFT JOIN @stage_listings ON true
    GROUP BY ALL
)
SELECT rule_name, threshold, sum(flagged)::BIGINT AS flagged_rows,
       count(*) FILTER (flagged = listings AND vin NOT SIMILAR TO ' *') AS vehicles_lost
FROM per_vehicle
GROUP BY ALL
