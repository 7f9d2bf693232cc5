SELECT *,
       CASE WHEN mileage IS NULL THEN 'missing'
            WHEN mileage < 0 THEN 'invalid'
            WHEN mileage >= 999999 THEN 'suspicious'
            ELSE 'accepted' END AS mileage_quality_status
FROM @grade_price
