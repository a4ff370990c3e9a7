-- Each property type's percentage of the quarter's Sales value.
WITH s AS (SELECT * FROM {transaction_summary} x WHERE transaction_group = 'Sales'),
t AS (SELECT period, SUM(value_aed) AS total FROM s GROUP BY period),
sh AS (SELECT s.period, s.period_label, s.property_type,
              CASE WHEN t.total = 0 THEN NULL ELSE s.value_aed / t.total * 100 END AS share
       FROM s JOIN t USING (period))
SELECT period, period_label,
       MAX(share) FILTER (WHERE property_type = 'Units') AS "Units",
       MAX(share) FILTER (WHERE property_type = 'Building') AS "Building",
       MAX(share) FILTER (WHERE property_type = 'Land') AS "Land",
       MAX(share) FILTER (WHERE property_type = 'Villa') AS "Villa"
FROM sh GROUP BY period, period_label
