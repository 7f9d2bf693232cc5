SELECT facet, nullif(upper(trim(spelling, ' ')), '') AS facet_value, count(*) AS vehicles,
       min(listing_price) AS min_price, max(listing_price) AS max_price
FROM (SELECT * REPLACE (year::VARCHAR AS year) FROM @consumer_inventory)
UNPIVOT INCLUDE NULLS (spelling FOR facet IN (
    make, year, fuel_type, transmission, drivetrain, exterior_color, vehicle_condition,
    title_status, state))
GROUP BY ALL
