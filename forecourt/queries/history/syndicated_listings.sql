WITH ads AS (
    FROM (SELECT DISTINCT vin, listing_id, posting_date, region FROM @listing_fact)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT ad.*, count(*) AS copies
FROM ads AS ad
JOIN ads AS other ON other.vin = ad.vin AND other.region != ad.region
WHERE abs(epoch_us(other.posting_date) - epoch_us(ad.posting_date)) <= 24 * 3600e6
GROUP BY ALL
