-- The ordinary history over repaired sources. A null title passes through it under a stand-in, and
-- each id is paired beforehand with the one listed name that may repair it.
WITH ads AS (
    SELECT * REPLACE (trim(vin, ' ') AS vin,
                      if(manufacturer SIMILAR TO ' *', NULL, manufacturer) AS manufacturer,
                      coalesce(title_status, chr(1)) AS title_status)
    FROM @latest_load_per_listing
),
names AS (
    SELECT DISTINCT trim(manufacturer, ' ') AS manufacturer
    FROM manufacturers
    WHERE manufacturer NOT SIMILAR TO ' *'
),
decisions AS (
    SELECT * REPLACE (upper(trim(corrected_vin, ' ')) AS corrected_vin)
    FROM @latest_review_per_listing
),
longest_match AS (
    WITH raw_listings AS (FROM ads), manufacturers AS (FROM names)
    FROM @match_manufacturer
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY length(matched_make) DESC, matched_make) = 1
)
SELECT * REPLACE (nullif(title_status, chr(1)) AS title_status)
FROM (
    WITH listing_reviews AS (FROM decisions)
    FROM @listing_fact(match_manufacturer = longest_match)
)
