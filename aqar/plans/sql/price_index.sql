-- Sales ticket index per property type, rebased to the first quarter with a ticket.
WITH s AS (SELECT * FROM {transaction_summary} x WHERE transaction_group = 'Sales'),
b AS (SELECT property_type, arg_min(avg_value_per_txn, period) FILTER (WHERE avg_value_per_txn IS NOT NULL) AS base
      FROM s GROUP BY property_type)
SELECT s.period, s.period_label, s.property_type,
       CASE WHEN b.base IS NULL OR b.base = 0 THEN NULL ELSE s.avg_value_per_txn / b.base * 100 END AS index_value
FROM s JOIN b USING (property_type)
