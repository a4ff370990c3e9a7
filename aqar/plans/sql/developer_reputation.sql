-- Developer track record and reputation score (all developers with at least one project).
WITH d AS (
  SELECT developer_name, COUNT(*) AS n_projects, SUM(no_of_units) AS total_units,
         AVG(percent_completed) AS avg_completion, AVG(CAST(is_delivered AS DOUBLE)) * 100 AS delivered_rate,
         AVG(CAST(is_ready AS DOUBLE)) * 100 AS ready_rate, AVG(planned_duration_days) AS avg_duration_days,
         COUNT(DISTINCT area_name_en) AS n_areas, ln(1 + SUM(no_of_units)) AS lu
  FROM {clean_projects} p GROUP BY developer_name),
b AS (SELECT MIN(lu) AS lo, MAX(lu) AS hi FROM d),
s AS (SELECT d.*, round_even((0.60 * delivered_rate + 0.25 * avg_completion
                              + 0.15 * ((lu - b.lo) / (b.hi - b.lo + 1e-9) * 100)) * 100, 0) / 100 AS reputation_score
      FROM d, b)
SELECT CAST(row_number() OVER (ORDER BY reputation_score DESC, developer_name) AS INTEGER) AS rank, developer_name,
       n_projects, total_units, avg_completion, delivered_rate, ready_rate, avg_duration_days, n_areas,
       reputation_score
FROM s
