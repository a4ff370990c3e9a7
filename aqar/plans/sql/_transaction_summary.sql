SELECT year, quarter_number, period, period_label, property_type, transaction_group,
       SUM(amount) FILTER (WHERE measure = 'Value') AS value_aed,
       SUM(amount) FILTER (WHERE measure = 'Number') AS count,
       CASE WHEN SUM(amount) FILTER (WHERE measure = 'Number') = 0 THEN NULL
            ELSE SUM(amount) FILTER (WHERE measure = 'Value') / SUM(amount) FILTER (WHERE measure = 'Number')
       END AS avg_value_per_txn
FROM {clean_transactions} t
GROUP BY year, quarter_number, period, period_label, property_type, transaction_group
