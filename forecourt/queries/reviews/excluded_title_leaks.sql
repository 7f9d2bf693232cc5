FROM (
    SELECT vin, listing_id, title_status,
           (SELECT count(*) FROM raw_listings AS ad
            WHERE upper(trim(ad.vin, ' ')) = upper(trim(car.vin, ' '))
              AND lower(ad.title_status) SIMILAR TO ' *(missing|parts only|salvage) *') AS bad_ads,
           (SELECT count(*) FROM listing_reviews AS review
            WHERE review.listing_id = car.listing_id
              AND lower(corrected_title_status) SIMILAR TO ' *(missing|parts only|salvage) *'
           ) AS bad_reviews
    FROM @consumer_inventory AS car
)
WHERE bad_ads + bad_reviews > 0
