-- Off-plan units per planned end year and build-progress band.
SELECT CAST(year(project_end_date) AS INTEGER) AS end_year,
       CASE WHEN percent_completed <= 30 THEN '<30% built' WHEN percent_completed <= 70 THEN '30-70% built'
            ELSE '>70% built' END AS progress_band,
       SUM(no_of_units) AS units
FROM {clean_projects} p
WHERE is_offplan AND project_end_date IS NOT NULL AND year(project_end_date) >= 2024
GROUP BY 1, 2
