-- Overdue off-plan projects as of 2026-01-01, zombies first, then most units, then id.
WITH o AS (
  SELECT project_id, master_project_en, area_name_en, developer_name, project_status, percent_completed,
         no_of_units, project_end_date,
         round_even(date_diff('day', project_end_date, DATE '2026-01-01') / 30.44 * 10, 0) / 10 AS months_overdue,
         percent_completed < 30 AS is_zombie
  FROM {clean_projects} p
  WHERE is_offplan AND project_end_date IS NOT NULL AND project_end_date < DATE '2026-01-01'
)
SELECT CAST(row_number() OVER (ORDER BY is_zombie DESC, no_of_units DESC, project_id) AS INTEGER) AS position, *
FROM o
