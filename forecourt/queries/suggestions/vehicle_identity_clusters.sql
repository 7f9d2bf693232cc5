WITH RECURSIVE held AS (
    FROM (
        SELECT id, 'vin' AS kind, upper(trim(vin, ' ')) AS mark FROM raw_listings
        UNION SELECT id, 'photo', image_url FROM raw_listings
        UNION SELECT listing_id, 'vin', upper(trim(corrected_vin, ' '))
              FROM listing_reviews WHERE approval_status = 'updated'
    )
    WHERE mark != '' AND id IN (SELECT id FROM raw_listings)
),
telling AS (
    SELECT kind, mark, min(id) AS hub
    FROM held
    JOIN raw_listings USING (id)
    GROUP BY ALL
    HAVING count(DISTINCT year) <= 5
),
links AS (
    SELECT unnest([id, hub]) AS id, unnest([hub, id]) AS other FROM held NATURAL JOIN telling
),
reached (id, origin) AS (
    SELECT id, id
    FROM raw_listings
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT id AS listing_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
