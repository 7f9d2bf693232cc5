SELECT vin, if(shown.vin IS NULL, 'absent', 'stale') AS effect,
       shown.listing_id AS shown_listing_id, shown.listing_price AS shown_price,
       shown.posting_date AS shown_posted, count(DISTINCT held.listing_id) AS held_listings,
       max(held.posting_date) AS newest_held_posted
FROM (FROM @audit_queue ANTI JOIN @listing_fact USING (listing_id)) AS held
LEFT JOIN @consumer_inventory AS shown USING (vin)
WHERE has_vin_issue = 0 AND held.listing_id IS NOT NULL
  AND held.posting_date > coalesce(shown.posting_date, '-infinity')
GROUP BY ALL
