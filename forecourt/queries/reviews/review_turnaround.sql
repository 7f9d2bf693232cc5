SELECT date_trunc('week', reviewed_at)::DATE AS week_start, approval_status, count(*) AS decisions,
       count(*) FILTER (waited < 0) AS backdated,
       quantile_cont(waited, 0.5) FILTER (waited >= 0) AS median_hours,
       quantile_cont(waited, 0.9) FILTER (waited >= 0) AS p90_hours
FROM (
    SELECT DISTINCT listing_id, approval_status, posting_date, reviewed_at,
           (epoch_us(reviewed_at) - epoch_us(posting_date)) / 3600e6 AS waited
    FROM @audit_queue
)
WHERE waited IS NOT NULL AND approval_status IN ('approved', 'updated', 'rejected')
GROUP BY ALL
