FROM @normalize_case
WHERE NOT list_contains(['Missing', 'Parts Only', 'Salvage'], title_status)
