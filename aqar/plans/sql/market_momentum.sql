-- Headline momentum of Sales value against the all-time high, the same quarter a year earlier,
-- the previous observed quarter and the first quarter.
WITH v AS (
  SELECT year, quarter_number, period, period_label, COALESCE(SUM(count), 0) AS c, COALESCE(SUM(value_aed), 0) AS val
  FROM {transaction_summary} s WHERE transaction_group = 'Sales'
  GROUP BY year, quarter_number, period, period_label),
o AS (SELECT *, row_number() OVER (ORDER BY period DESC) AS rd, row_number() OVER (ORDER BY period) AS ra,
             lag(val) OVER (ORDER BY period) AS prior_val, lag(period_label) OVER (ORDER BY period) AS prior_label
      FROM v),
f AS (SELECT period AS first_period, val AS first_value, period_label AS first_label FROM o WHERE ra = 1),
m AS (SELECT MAX(val) AS top, COUNT(*) AS n FROM v)
SELECT o.period_label, o.val AS value_aed, o.c AS count, o.val >= m.top AS all_time_high,
       CASE WHEN y.val IS NULL OR y.val = 0 THEN NULL ELSE (o.val / y.val - 1) * 100 END AS yoy_pct,
       y.period_label AS yoy_label,
       CASE WHEN o.prior_val = 0 THEN NULL ELSE (o.val / o.prior_val - 1) * 100 END AS last_comp_pct,
       o.prior_label AS last_comp_label,
       CASE WHEN f.first_value = 0 THEN NULL
            ELSE (pow(o.val / f.first_value, 1.0 / greatest(o.period - f.first_period, 1e-9)) - 1) * 100 END AS cagr_pct,
       f.first_label, f.first_value
FROM o CROSS JOIN f CROSS JOIN m
LEFT JOIN v y ON y.year = o.year - 1 AND y.quarter_number = o.quarter_number
WHERE o.rd = 1 AND m.n >= 2
