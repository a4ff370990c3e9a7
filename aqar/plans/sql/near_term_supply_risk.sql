-- Units promised by 2027 and the share in projects at most 30% built.
WITH b AS (
  SELECT CAST(year(project_end_date) AS INTEGER) AS end_year, percent_completed <= 30 AS low, no_of_units
  FROM {clean_projects} p
  WHERE is_offplan AND project_end_date IS NOT NULL AND year(project_end_date) BETWEEN 2024 AND 2027
)
SELECT COALESCE(SUM(no_of_units), 0) AS near_total_units,
       COALESCE(SUM(no_of_units) FILTER (WHERE low), 0) AS near_risky_units,
       CASE WHEN COALESCE(SUM(no_of_units), 0) = 0 THEN NULL
            ELSE COALESCE(SUM(no_of_units) FILTER (WHERE low), 0) * 100.0 / SUM(no_of_units) END AS risky_share_pct
FROM b
