SELECT listing_id, approval_status, reviewed_at,
       concat_ws(',',
           if(vin NOT SIMILAR TO ' *', NULL, 'vin'),
           if(make IS NOT NULL, NULL, 'make'),
           if(list_contains(tolerated, resolved_model_quality_status)
              OR (approval_status = 'approved' AND resolved_model_quality_status = 'invalid'),
              NULL, 'model'),
           if(list_contains(tolerated, resolved_price_quality_status), NULL, 'price'),
           if(list_contains(tolerated, resolved_mileage_quality_status), NULL, 'mileage')
       ) AS failed_fields
FROM (
    SELECT *, if(approval_status = 'approved',
                 ['accepted', 'suspicious', 'suspiciously_low', 'suspiciously_high'],
                 ['accepted']) AS tolerated
    FROM @resolve_reviews
)
WHERE failed_fields != ''
