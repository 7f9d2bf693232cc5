SELECT *, row_number() OVER (ORDER BY unresolved_rows DESC, first_word) AS place
FROM (
    SELECT first_word, unresolved_rows, count(make) AS supplied_rows
    FROM (
        SELECT upper(split_part(trim(model, ' '), ' ', 1)) AS first_word, count(*) AS unresolved_rows
        FROM @repair_make_model
        WHERE make IS NULL AND model_quality_status = 'accepted' AND trim(model, ' ') LIKE '% %'
        GROUP BY ALL
    )
    LEFT JOIN @stage_listings ON upper(trim(make, ' ')) = first_word
    GROUP BY ALL
)
