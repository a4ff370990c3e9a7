-- Mortgage value against Sales value per quarter, for quarters with both groups.
SELECT period, period_label,
       COALESCE(SUM(value_aed) FILTER (WHERE transaction_group = 'Sales'), 0) AS sales_value,
       COALESCE(SUM(value_aed) FILTER (WHERE transaction_group = 'Mortgages'), 0) AS mortgage_value,
       CASE WHEN COALESCE(SUM(value_aed) FILTER (WHERE transaction_group = 'Sales'), 0) = 0 THEN NULL
            ELSE COALESCE(SUM(value_aed) FILTER (WHERE transaction_group = 'Mortgages'), 0)
                 / SUM(value_aed) FILTER (WHERE transaction_group = 'Sales') END AS mortgage_to_sales
FROM {transaction_summary} s
GROUP BY period, period_label
HAVING COUNT(*) FILTER (WHERE transaction_group = 'Sales') > 0
   AND COUNT(*) FILTER (WHERE transaction_group = 'Mortgages') > 0
