SELECT *, stratum_size / count(*) OVER (PARTITION BY state, record_resolution) AS weight
FROM (
    SELECT vin, listing_id, state, record_resolution, count(*) OVER stratum AS stratum_size
    FROM @consumer_inventory
    WINDOW stratum AS (PARTITION BY state, record_resolution)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(vin)) <= 20
)
