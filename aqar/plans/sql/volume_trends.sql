-- Total Sales deal count and value per quarter.
SELECT period, period_label, COALESCE(SUM(count), 0) AS count, COALESCE(SUM(value_aed), 0) AS value_aed
FROM {transaction_summary} s WHERE transaction_group = 'Sales'
GROUP BY period, period_label
