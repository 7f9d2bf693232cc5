WITH lenient AS @consumer_inventory,
strict_history AS @strict_listing_fact,
repaired AS @consumer_inventory(listing_fact = strict_history)
SELECT vin,
       CASE WHEN lenient.vin IS NULL THEN 'added' WHEN repaired.vin IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       lenient.listing_id AS old_listing_id, lenient.listing_price AS old_price,
       repaired.listing_id AS new_listing_id, repaired.listing_price AS new_price,
       repaired.record_resolution
FROM lenient
FULL JOIN repaired USING (vin)
WHERE vin NOT IN (SELECT vin FROM (FROM lenient INTERSECT FROM repaired))
