-- Counts and units of overdue and zombie off-plan projects as of 2026-01-01.
SELECT COUNT(*) AS n_overdue, COALESCE(SUM(no_of_units), 0) AS overdue_units,
       COUNT(*) FILTER (WHERE percent_completed < 30) AS n_zombie,
       COALESCE(SUM(no_of_units) FILTER (WHERE percent_completed < 30), 0) AS zombie_units,
       30.0 AS threshold
FROM {clean_projects} p
WHERE is_offplan AND project_end_date IS NOT NULL AND project_end_date < DATE '2026-01-01'
