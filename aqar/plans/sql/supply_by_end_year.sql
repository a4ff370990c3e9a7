-- Off-plan projects and units per planned end year from 2024, with running units.
WITH y AS (SELECT CAST(year(project_end_date) AS INTEGER) AS end_year, COUNT(*) AS projects, SUM(no_of_units) AS units
           FROM {clean_projects} p
           WHERE is_offplan AND project_end_date IS NOT NULL AND year(project_end_date) >= 2024 GROUP BY 1)
SELECT end_year, projects, units, SUM(units) OVER (ORDER BY end_year) AS cumulative_units FROM y
