SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_quality_|^has_')),
       'automated' AS record_resolution
FROM @flag_issues
WHERE has_vin_issue + has_model_issue + has_price_issue + has_mileage_issue = 0 AND make IS NOT NULL
