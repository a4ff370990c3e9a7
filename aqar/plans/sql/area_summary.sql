-- Development profile per area.
SELECT area_name_en, COUNT(*) AS n_projects, SUM(no_of_units) AS total_units,
       AVG(percent_completed) AS avg_completion,
       AVG(CAST(is_ready AS DOUBLE)) * 100 AS ready_rate, AVG(CAST(is_offplan AS DOUBLE)) * 100 AS offplan_rate,
       COUNT(DISTINCT developer_name) AS n_developers, AVG(planned_duration_days) AS avg_duration_days,
       AVG(CAST(is_delivered AS DOUBLE)) * 100 AS delivery_rate
FROM {clean_projects} p GROUP BY area_name_en
