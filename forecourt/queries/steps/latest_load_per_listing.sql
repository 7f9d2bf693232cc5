FROM raw_listings
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY loaded_at DESC, price DESC, vin DESC, manufacturer DESC, model DESC, year DESC,
             odometer DESC, fuel DESC, transmission DESC, drive DESC, paint_color DESC,
             condition DESC, title_status DESC, image_url DESC, description DESC,
             posting_date DESC, region DESC, state DESC, lat DESC, long DESC
) = 1
