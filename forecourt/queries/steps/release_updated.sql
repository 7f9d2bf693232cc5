SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(approval|review|resolved)')),
       approval_status AS record_resolution
FROM @resolve_reviews
WHERE approval_status = 'updated' AND vin NOT SIMILAR TO ' *' AND make IS NOT NULL
  AND COLUMNS('^resolved_') = 'accepted'
