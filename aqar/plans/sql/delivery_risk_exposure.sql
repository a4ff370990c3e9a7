-- Share of the off-plan unit pipeline below 30% built.
SELECT COALESCE(SUM(no_of_units), 0) AS pipeline_units,
       COALESCE(SUM(no_of_units) FILTER (WHERE percent_completed < 30), 0) AS at_risk_units,
       COUNT(*) FILTER (WHERE percent_completed < 30) AS at_risk_projects,
       CASE WHEN COALESCE(SUM(no_of_units), 0) = 0 THEN 0.0
            ELSE COALESCE(SUM(no_of_units) FILTER (WHERE percent_completed < 30), 0) * 100.0 / SUM(no_of_units)
       END AS at_risk_share,
       30.0 AS threshold
FROM {clean_projects} p WHERE is_offplan
