-- Reliability score per developer with at least ten projects, as of 2026-01-01.
WITH d AS (
  SELECT developer_name, COUNT(*) AS n_projects, SUM(no_of_units) AS total_units,
         AVG(CAST(is_delivered AS DOUBLE)) * 100 AS delivered_rate, AVG(percent_completed) AS avg_completion,
         COUNT(*) FILTER (WHERE is_offplan AND project_end_date < DATE '2026-01-01') AS overdue_projects,
         COALESCE(SUM(no_of_units) FILTER (WHERE is_offplan AND project_end_date < DATE '2026-01-01'), 0)
           AS overdue_units
  FROM {clean_projects} p GROUP BY developer_name HAVING COUNT(*) >= 10
), s AS (
  SELECT *, overdue_projects * 1.0 / n_projects AS overdue_share,
         0.4 * delivered_rate + 0.3 * avg_completion + 0.3 * (100 - 100 * (overdue_projects * 1.0 / n_projects))
           AS score
  FROM d
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, developer_name) AS INTEGER) AS rank, developer_name,
       n_projects, total_units,
       round_even(delivered_rate * 10, 0) / 10 AS delivered_rate, round_even(avg_completion * 10, 0) / 10 AS avg_completion,
       overdue_projects, overdue_units, round_even(overdue_share * 10, 0) / 10 AS overdue_share,
       round_even(score * 10, 0) / 10 AS reliability_score
FROM s
