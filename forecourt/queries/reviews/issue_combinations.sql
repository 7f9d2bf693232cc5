SELECT *, queue_rows - pending - approved - updated - rejected AS other_status
FROM (
    SELECT COLUMNS('^has_'), count(*) AS queue_rows, count(DISTINCT listing_id) AS listings,
           count(*) FILTER (approval_status = 'pending') AS pending,
           count(*) FILTER (approval_status = 'approved') AS approved,
           count(*) FILTER (approval_status = 'updated') AS updated,
           count(*) FILTER (approval_status = 'rejected') AS rejected
    FROM @audit_queue
    GROUP BY ALL
)
