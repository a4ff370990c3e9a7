-- Top 10 areas by off-plan units in projects below 30% built.
WITH a AS (
  SELECT area_name_en, SUM(no_of_units) AS pipeline_units,
         COALESCE(SUM(no_of_units) FILTER (WHERE percent_completed < 30), 0) AS at_risk_units
  FROM {clean_projects} p WHERE is_offplan GROUP BY area_name_en
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY at_risk_units DESC, area_name_en) AS INTEGER) AS rank, area_name_en,
         pipeline_units, at_risk_units,
         CASE WHEN pipeline_units = 0 THEN NULL ELSE at_risk_units * 100.0 / pipeline_units END AS at_risk_share
  FROM a
)
SELECT * FROM r WHERE rank <= 10
