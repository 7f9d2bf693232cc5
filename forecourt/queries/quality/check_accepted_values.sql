SELECT 'listing_fact' AS dataset, 'record_resolution' AS column_name,
       record_resolution AS bad_value, count(*) AS occurrences
FROM @listing_fact
WHERE record_resolution NOT IN ('automated', 'approved', 'updated')
GROUP BY ALL
UNION ALL
SELECT 'listing_reviews', 'approval_status', approval_status, count(*)
FROM listing_reviews
WHERE approval_status NOT IN ('pending', 'approved', 'updated', 'rejected')
GROUP BY ALL
