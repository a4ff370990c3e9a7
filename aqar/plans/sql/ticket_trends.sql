-- Latest Sales ticket per type and its change against four observed quarters earlier.
WITH s AS (
  SELECT property_type, period, period_label, avg_value_per_txn AS v,
         lag(avg_value_per_txn, 4) OVER (PARTITION BY property_type ORDER BY period) AS back,
         row_number() OVER (PARTITION BY property_type ORDER BY period DESC) AS rd,
         count(*) OVER (PARTITION BY property_type) AS n
  FROM {transaction_summary} x WHERE transaction_group = 'Sales' AND avg_value_per_txn IS NOT NULL)
SELECT property_type, v AS latest, period_label AS latest_label,
       CASE WHEN back = 0 THEN NULL ELSE (v / back - 1) * 100 END AS chg_4q_pct
FROM s WHERE rd = 1 AND n >= 5
