WITH queue AS @audit_queue
SELECT id AS listing_id,
       CASE WHEN id IN (SELECT listing_id FROM @consumer_inventory) THEN 'in_inventory'
            WHEN accepted > 0 THEN 'in_history'
            WHEN id IN (SELECT listing_id FROM @quarantine_rejected) THEN 'rejected'
            WHEN id IN (SELECT listing_id FROM @resolve_reviews) THEN 'blocked'
            WHEN id IN (SELECT listing_id FROM queue WHERE approval_status = 'pending') THEN 'pending'
            WHEN id IN (SELECT listing_id FROM queue) THEN 'unknown_status'
            WHEN id IN (SELECT listing_id FROM @stage_listings) IS NOT TRUE THEN 'excluded_title'
       END AS disposition,
       raw_rows, coalesce(accepted, 0) AS fact_rows
FROM (SELECT id, count(*) AS raw_rows FROM raw_listings WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN (SELECT listing_id AS id, count(*) AS accepted FROM @listing_fact GROUP BY ALL) USING (id)
