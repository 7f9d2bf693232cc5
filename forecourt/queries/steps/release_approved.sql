SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(approval|review|resolved)')),
       approval_status AS record_resolution
FROM @resolve_reviews
WHERE approval_status = 'approved' AND vin NOT SIMILAR TO ' *' AND make IS NOT NULL
  AND model NOT SIMILAR TO ' *' AND listing_price > 0 AND mileage >= 0
