SELECT *
FROM @project_listings
-- The titles that are dropped for good. A null title fails the test too.
WHERE lower(title_status) NOT IN ('missing', 'parts only', 'salvage')
