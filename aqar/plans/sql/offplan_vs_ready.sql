-- Off-plan against ready inventory, always two rows.
WITH seg AS (SELECT 'Off-plan' AS segment, 'is_offplan' AS flag UNION ALL SELECT 'Ready', 'is_ready')
SELECT segment,
       COUNT(p.project_id) AS n_projects, COALESCE(SUM(p.no_of_units), 0) AS total_units,
       round_even(AVG(p.percent_completed) * 100, 0) / 100 AS avg_completion,
       round_even(AVG(p.no_of_units) * 10, 0) / 10 AS avg_units_per_project,
       round_even(AVG(p.planned_duration_days) * 10, 0) / 10 AS avg_duration_days
FROM seg LEFT JOIN {clean_projects} p
  ON (seg.flag = 'is_offplan' AND p.is_offplan) OR (seg.flag = 'is_ready' AND p.is_ready)
GROUP BY segment
