WITH models AS (
    SELECT model, regexp_extract_all(lower(model), '[^ ]+') AS words, count(*) AS listings
    FROM @repair_make_model
    WHERE make IS NULL
    GROUP BY ALL
),
names AS (
    SELECT trim(manufacturer, ' ') AS suggested_make,
           regexp_extract_all(lower(manufacturer), '[^ ]+') AS parts
    FROM manufacturers
),
compared AS (
    SELECT model, listings, suggested_make, array_to_string(parts, ' ') AS name,
           array_to_string(words[:len(parts)], ' ') AS opening,
           -- DuckDB counts edits in bytes, so each character is first replaced by a one-byte one.
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS one_byte
    FROM models
    JOIN names ON len(parts) BETWEEN 1 AND len(words)
)
SELECT model, suggested_make,
       levenshtein(translate(name, name || opening, one_byte),
                   translate(opening, name || opening, one_byte))::INTEGER AS distance,
       listings
FROM compared
WHERE distance <= 2 AND 3 * distance <= length(name)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY distance, length(name) DESC, suggested_make) = 1
