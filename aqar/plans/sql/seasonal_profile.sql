-- Average Sales deal count per calendar quarter and seasonality strength.
WITH q AS (SELECT quarter_number, AVG(count) AS avg_count FROM {transaction_summary} x
           WHERE transaction_group = 'Sales' AND count IS NOT NULL GROUP BY quarter_number),
o AS (SELECT AVG(avg_count) AS overall, STDDEV_SAMP(avg_count) AS sd FROM q)
SELECT quarter_number, avg_count, avg_count / overall * 100 AS pct_of_avg, sd / overall AS seasonality_strength
FROM q, o
