WITH with_flags AS @flag_issues,
resolved AS @resolve_reviews(flag_issues = with_flags)
FROM @accept_automatically(flag_issues = with_flags)
UNION ALL
FROM @release_updated(resolve_reviews = resolved)
UNION ALL
FROM @release_approved(resolve_reviews = resolved)
