-- Area profile plus units of overdue off-plan projects (as of 2026-01-01) per area.
WITH p AS (SELECT * FROM {clean_projects} x),
a AS (
  SELECT area_name_en, COUNT(*) AS n_projects, SUM(no_of_units) AS total_units,
         AVG(percent_completed) AS avg_completion,
         AVG(CAST(is_ready AS DOUBLE)) * 100 AS ready_rate, AVG(CAST(is_offplan AS DOUBLE)) * 100 AS offplan_rate,
         COUNT(DISTINCT developer_name) AS n_developers, AVG(planned_duration_days) AS avg_duration_days,
         AVG(CAST(is_delivered AS DOUBLE)) * 100 AS delivery_rate
  FROM p GROUP BY area_name_en),
o AS (SELECT area_name_en, SUM(no_of_units) AS overdue_units FROM p
      WHERE is_offplan AND project_end_date IS NOT NULL AND project_end_date < DATE '2026-01-01'
      GROUP BY area_name_en)
SELECT a.*, COALESCE(o.overdue_units, 0) AS overdue_units FROM a LEFT JOIN o USING (area_name_en)
