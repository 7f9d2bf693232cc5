SELECT 'accepted' AS destination, * EXCLUDE (record_resolution)
FROM @accept_automatically
UNION ALL
SELECT 'audit', COLUMNS(lambda name: NOT regexp_matches(name, '_quality_|^has_'))
FROM @keep_flagged
