SELECT listing_id,
       count(*) FILTER (approval_status = 'approved') AS approved,
       count(*) FILTER (approval_status = 'updated') AS updated,
       count(*) FILTER (approval_status = 'rejected') AS rejected,
       count(DISTINCT (corrected_vin, corrected_make, corrected_model, corrected_listing_price,
                       corrected_mileage)) FILTER (approval_status = 'updated') AS correction_sets,
       max(reviewed_at) AS last_reviewed_at
FROM (SELECT DISTINCT * FROM listing_reviews)
WHERE listing_id IS NOT NULL AND approval_status IN ('approved', 'updated', 'rejected')
GROUP BY listing_id
HAVING count(DISTINCT approval_status) > 1 OR correction_sets > 1
