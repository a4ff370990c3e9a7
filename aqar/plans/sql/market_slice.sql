-- Mortgages of Units and Villa: price index, per-quarter totals and the all-time Sales deal count.
WITH s AS (SELECT * FROM {transaction_summary} x),
r AS (SELECT * FROM s WHERE transaction_group = 'Mortgages' AND property_type IN ('Units', 'Villa')),
b AS (SELECT property_type, arg_min(avg_value_per_txn, period) FILTER (WHERE avg_value_per_txn IS NOT NULL) AS base
      FROM r GROUP BY property_type),
pt AS (SELECT period, COALESCE(SUM(count), 0) AS period_count, COALESCE(SUM(value_aed), 0) AS period_value
       FROM r GROUP BY period),
a AS (SELECT COALESCE(SUM(count), 0) AS all_time_sales_count FROM s WHERE transaction_group = 'Sales')
SELECT r.period, r.period_label, r.property_type,
       CASE WHEN b.base IS NULL OR b.base = 0 THEN NULL ELSE r.avg_value_per_txn / b.base * 100 END AS index_value,
       pt.period_count, pt.period_value, a.all_time_sales_count
FROM r JOIN b USING (property_type) JOIN pt USING (period) CROSS JOIN a
