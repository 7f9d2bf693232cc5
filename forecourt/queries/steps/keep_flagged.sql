FROM @flag_issues
WHERE greatest(*COLUMNS('^has_')) = 1
