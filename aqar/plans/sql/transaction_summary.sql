-- Quarterly value, deal count and average ticket per property type and group.
SELECT * FROM {transaction_summary} s
