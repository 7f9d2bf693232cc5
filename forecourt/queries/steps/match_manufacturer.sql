SELECT listing.*, manufacturer AS matched_make
FROM @stage_listings AS listing
LEFT JOIN manufacturers ON make IS NULL AND starts_with(lower(model), lower(manufacturer) || ' ')
