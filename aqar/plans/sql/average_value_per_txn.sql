-- Sales average ticket per quarter, one column per property type.
SELECT period, period_label,
       MAX(avg_value_per_txn) FILTER (WHERE property_type = 'Units') AS "Units",
       MAX(avg_value_per_txn) FILTER (WHERE property_type = 'Building') AS "Building",
       MAX(avg_value_per_txn) FILTER (WHERE property_type = 'Land') AS "Land",
       MAX(avg_value_per_txn) FILTER (WHERE property_type = 'Villa') AS "Villa"
FROM {transaction_summary} s WHERE transaction_group = 'Sales'
GROUP BY period, period_label
HAVING COUNT(avg_value_per_txn) > 0
