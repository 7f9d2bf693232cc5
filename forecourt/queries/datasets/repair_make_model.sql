WITH repaired AS (
    SELECT * EXCLUDE (make, model, matched_make),
           coalesce(make, matched_make) AS make,
           CASE WHEN matched_make IS NULL THEN model
                ELSE trim(substring(model, length(matched_make) + 1), ' ') END AS model
    FROM @match_manufacturer
)
SELECT *,
       CASE WHEN model IS NULL OR trim(model, ' ') = '' THEN 'missing'
            -- The placeholders that sellers type, then the first characters of sales talk.
            WHEN upper(trim(model, ' ')) IN ('-', '--', '/', 'N/A', 'NA', 'NONE', 'UNKNOWN')
                 OR left(trim(model, ' '), 1) IN ('$', '*', '/', '(') THEN 'invalid'
            ELSE 'accepted' END AS model_quality_status
FROM repaired
