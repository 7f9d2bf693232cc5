SELECT *, count(*) OVER peer_group AS peers, median(listing_price) OVER peer_group AS median_price,
       if(listing_price > median_price, 'high', 'low') AS direction
FROM (SELECT vin, upper(trim(make, ' ')) AS make, year, listing_price FROM @consumer_inventory)
WHERE year IS NOT NULL
WINDOW peer_group AS (PARTITION BY make, floor(year / 5))
QUALIFY peers >= 5 AND listing_price NOT BETWEEN median_price / 4 AND median_price * 4
