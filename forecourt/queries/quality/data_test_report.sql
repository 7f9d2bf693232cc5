WITH findings AS (
    SELECT dataset, 'unique' AS test_name, 'listing_id' AS column_name
    FROM @check_unique_listing_ids
    UNION ALL SELECT dataset, 'not_null', column_name FROM @check_required_values
    UNION ALL SELECT dataset, 'accepted_values', column_name FROM @check_accepted_values
    UNION ALL SELECT dataset, 'excluded_title', 'title_status' FROM @check_excluded_titles
    UNION ALL SELECT dataset, 'positive', 'listing_price' FROM @check_positive_price
    UNION ALL SELECT 'consumer_inventory', 'in_range', 'coordinates' FROM @check_coordinates
),
tests AS (
    SELECT dataset, test_name, unnest(column_names) AS column_name
    FROM (
        VALUES ('stage_listings', 'unique', ['listing_id']),
               ('stage_listings', 'not_null', ['listing_id']),
               ('stage_listings', 'excluded_title', ['title_status']),
               ('listing_fact', 'unique', ['listing_id']),
               ('listing_fact', 'not_null',
                ['listing_id', 'listing_price', 'vin', 'make', 'mileage', 'record_resolution']),
               ('listing_fact', 'accepted_values', ['record_resolution']),
               ('consumer_inventory', 'unique', ['listing_id']),
               ('consumer_inventory', 'not_null', ['listing_id', 'listing_price']),
               ('consumer_inventory', 'positive', ['listing_price']),
               ('consumer_inventory', 'in_range', ['coordinates'])
    ) AS listed (dataset, test_name, column_names)
)
SELECT tests.*, count(findings.dataset) AS violations, count(findings.dataset) = 0 AS passed
FROM tests
NATURAL LEFT JOIN findings
GROUP BY ALL
