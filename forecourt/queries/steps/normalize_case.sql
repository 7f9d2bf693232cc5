-- Each name is cut into pieces that end at a word break, and every piece is capitalized.
SELECT listing_id, listing_price, vin, make, model, year, mileage, fuel_type, transmission,
       drivetrain, exterior_color, vehicle_condition, title_status, posting_date, region, state,
       latitude, longitude
FROM (
    SELECT listing_id, listing_price, year, mileage, posting_date, latitude, longitude,
           upper(COLUMNS(['vin', 'drivetrain', 'state'])),
           list_reduce(
               regexp_extract_all(
                   COLUMNS(['make', 'model', 'fuel_type', 'transmission', 'exterior_color',
                            'vehicle_condition', 'title_status', 'region']),
                   '(?s)(?:[^[:space:][:punct:]]|'')*.?'),
               lambda done, piece: done || upper(piece[1]) || lower(piece[2:]),
               '')
    FROM @project_listings
)
