-- The twelve model features and the target per clean project, with leave-one-out developer signals
-- and the two nullable features filled with their exact medians.
WITH p AS (SELECT * FROM {clean_projects} x),
d AS (SELECT developer_name, COUNT(*) AS n, SUM(CAST(is_delivered AS DOUBLE)) AS sd, SUM(percent_completed) AS sp,
             SUM(no_of_units) AS su
      FROM p GROUP BY developer_name),
g AS (SELECT AVG(CAST(is_delivered AS DOUBLE)) AS gd, AVG(percent_completed) AS gp FROM p),
t AS (SELECT project_type, CAST(row_number() OVER (ORDER BY project_type) - 1 AS DOUBLE) AS code
      FROM (SELECT DISTINCT project_type FROM p WHERE project_type IS NOT NULL) q),
r AS (
  SELECT p.project_id,
         CAST(p.no_of_units AS DOUBLE) AS no_of_units, CAST(p.no_of_buildings AS DOUBLE) AS no_of_buildings,
         CAST(p.no_of_villas AS DOUBLE) AS no_of_villas, CAST(p.no_of_lands AS DOUBLE) AS no_of_lands,
         CAST(p.total_assets AS DOUBLE) AS total_assets,
         CAST(p.planned_duration_days AS DOUBLE) AS planned_duration_days, CAST(p.start_year AS DOUBLE) AS start_year,
         CAST(d.n AS DOUBLE) AS dev_n_projects, CAST(d.su AS DOUBLE) AS dev_total_units,
         CASE WHEN d.n <= 1 THEN g.gd * 100
              ELSE (d.sd - CAST(p.is_delivered AS DOUBLE)) / (d.n - 1) * 100 END AS dev_delivered_rate_loo,
         CASE WHEN d.n <= 1 THEN g.gp ELSE (d.sp - p.percent_completed) / (d.n - 1) END AS dev_avg_completion_loo,
         COALESCE(t.code, -1.0) AS project_type_code,
         p.percent_completed AS target
  FROM p JOIN d USING (developer_name) LEFT JOIN t USING (project_type) CROSS JOIN g),
m AS (SELECT COALESCE(quantile_cont(planned_duration_days, 0.5), 0) AS md,
             COALESCE(quantile_cont(start_year, 0.5), 0) AS ms FROM r)
SELECT project_id, no_of_units, no_of_buildings, no_of_villas, no_of_lands, total_assets,
       COALESCE(planned_duration_days, m.md) AS planned_duration_days, COALESCE(start_year, m.ms) AS start_year,
       dev_n_projects, dev_total_units, dev_delivered_rate_loo, dev_avg_completion_loo, project_type_code, target
FROM r CROSS JOIN m
