SELECT ['region', 'state', 'all'][1 + grouping(state) + grouping(region)] AS grain, state, region,
       count(*) AS listings,
       sum(COLUMNS('^has_(\w+)'))::BIGINT AS "\1s",
       count(*) FILTER (has_vin_issue + has_make_issue + has_model_issue + has_price_issue
                        + has_mileage_issue > 0) AS flagged,
       flagged / listings AS flagged_share
FROM @flag_issues
GROUP BY ROLLUP (state, region)
HAVING count(*) > 0
