WITH stored_ads AS @latest_load_per_listing,
merged_ads AS (
    SELECT * EXCLUDE (merge_action), NULL::TIMESTAMP AS loaded_at FROM @merge_listing_delivery
),
earlier AS (WITH raw_listings AS (FROM stored_ads) FROM @consumer_inventory),
later AS (WITH raw_listings AS (FROM merged_ads) FROM @consumer_inventory)
SELECT *, 'unchanged' AS change_type FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, CASE WHEN vin IN (SELECT vin FROM earlier) THEN 'changed' ELSE 'added' END
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM earlier ANTI JOIN later USING (vin)
