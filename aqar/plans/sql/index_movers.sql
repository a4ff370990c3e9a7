-- Latest Sales index per type and its change in points since the previous quarter with an index.
WITH s AS (SELECT * FROM {transaction_summary} x WHERE transaction_group = 'Sales'),
b AS (SELECT property_type, arg_min(avg_value_per_txn, period) FILTER (WHERE avg_value_per_txn IS NOT NULL) AS base
      FROM s GROUP BY property_type),
i AS (SELECT s.period, s.period_label, s.property_type,
             CASE WHEN b.base IS NULL OR b.base = 0 THEN NULL ELSE s.avg_value_per_txn / b.base * 100 END AS idx
      FROM s JOIN b USING (property_type)),
n AS (SELECT *, lag(idx) OVER (PARTITION BY property_type ORDER BY period) AS prev,
             row_number() OVER (PARTITION BY property_type ORDER BY period DESC) AS rd
      FROM i WHERE idx IS NOT NULL),
m AS (SELECT property_type, period_label AS latest_label, idx AS latest_index, idx - prev AS change_pts
      FROM n WHERE rd = 1 AND prev IS NOT NULL)
SELECT property_type, latest_label, latest_index, change_pts,
       CAST(row_number() OVER (ORDER BY change_pts DESC, property_type) AS INTEGER) AS rank
FROM m
