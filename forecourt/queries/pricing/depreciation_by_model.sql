-- Each slope is its simple regression, corrected for the part that runs through the other regressor.
WITH simple AS (
    SELECT if(grouping(model) = 0, 'model', 'make') AS grain, make, model, count(*) AS vehicles,
           avg(y) AS mean_y, avg(age) AS mean_age, avg(miles) AS mean_miles,
           regr_slope(y, age) AS y_on_age, regr_slope(y, miles) AS y_on_miles,
           regr_slope(miles, age) AS miles_on_age, regr_slope(age, miles) AS age_on_miles,
           corr(age, miles) ** 2 AS shared
    FROM (
        SELECT upper(trim(COLUMNS(['make', 'model']), ' ')), ln(listing_price) AS y,
               2025 - year AS age, mileage / 10000 AS miles
        FROM @consumer_inventory
        WHERE year BETWEEN 1950 AND 2025 AND listing_price BETWEEN 500 AND 1000000
          AND mileage < 999999
    )
    GROUP BY make, ROLLUP (model)
    HAVING count(*) >= 10 AND count(DISTINCT age) > 1 AND count(DISTINCT miles) > 1
)
SELECT grain, make, model, vehicles, exp(mean_y - b * mean_age - c * mean_miles) AS new_price,
       exp(b) AS factor_per_year, exp(c) AS factor_per_10k_miles
FROM (
    SELECT *, (y_on_age - y_on_miles * miles_on_age) / (1 - shared) AS b,
              (y_on_miles - y_on_age * age_on_miles) / (1 - shared) AS c
    FROM simple
    WHERE shared < 0.99
)
