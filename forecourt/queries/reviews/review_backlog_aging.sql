WITH queue AS @audit_queue,
items AS (
    SELECT DISTINCT listing_id, state, posting_date,
           (SELECT max(posting_date)::DATE FROM queue) - posting_date::DATE AS age
    FROM queue
    ANTI JOIN (FROM queue WHERE approval_status IN ('approved', 'updated', 'rejected'))
        USING (listing_id)
    WHERE listing_id IS NOT NULL
)
SELECT state,
       CASE WHEN age > 90 THEN 'over_90' WHEN age > 30 THEN '31_to_90' WHEN age > 7 THEN '8_to_30'
            WHEN age >= 0 THEN '0_to_7' ELSE 'undated' END AS age_band,
       count(*) AS waiting, min(posting_date) AS oldest_posted
FROM items
GROUP BY ALL
