-- Early and recent mean mortgage-to-sales ratio and the latest ratio.
WITH s AS (SELECT * FROM {transaction_summary} x),
c AS (
  SELECT period, period_label,
         CASE WHEN COALESCE(SUM(value_aed) FILTER (WHERE transaction_group = 'Sales'), 0) = 0 THEN NULL
              ELSE COALESCE(SUM(value_aed) FILTER (WHERE transaction_group = 'Mortgages'), 0)
                   / SUM(value_aed) FILTER (WHERE transaction_group = 'Sales') END AS ratio
  FROM s GROUP BY period, period_label
  HAVING COUNT(*) FILTER (WHERE transaction_group = 'Sales') > 0
     AND COUNT(*) FILTER (WHERE transaction_group = 'Mortgages') > 0),
r AS (SELECT *, row_number() OVER (ORDER BY period) AS a, row_number() OVER (ORDER BY period DESC) AS d FROM c)
SELECT AVG(ratio) FILTER (WHERE a <= 4) AS early_avg, AVG(ratio) FILTER (WHERE d <= 4) AS recent_avg,
       MAX(ratio) FILTER (WHERE d = 1) AS latest, MAX(period_label) FILTER (WHERE d = 1) AS latest_label
FROM r HAVING COUNT(*) > 0
