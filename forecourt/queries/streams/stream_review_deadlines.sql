SELECT id AS listing_id, loaded_at, min(reviewed_at) AS decided_at, decided_at IS NULL AS overdue
FROM raw_listings
LEFT JOIN listing_reviews
       ON listing_id = id AND approval_status IN ('approved', 'updated', 'rejected')
      AND reviewed_at BETWEEN loaded_at AND loaded_at + INTERVAL 168 HOURS
WHERE id IS NOT NULL AND lower(title_status) NOT IN ('missing', 'parts only', 'salvage')
  AND (price BETWEEN 500 AND 1000000 AND odometer BETWEEN 0 AND 999998) IS NOT TRUE
GROUP BY id, loaded_at
