-- Latest Sales count and value with changes against one and four observed quarters back.
WITH v AS (
  SELECT period, period_label, COALESCE(SUM(count), 0) AS c, COALESCE(SUM(value_aed), 0) AS val
  FROM {transaction_summary} s WHERE transaction_group = 'Sales' GROUP BY period, period_label
), l AS (
  SELECT *, lag(c, 1) OVER w AS c1, lag(val, 1) OVER w AS v1, lag(period_label, 1) OVER w AS l1,
         lag(c, 4) OVER w AS c4, lag(val, 4) OVER w AS v4, lag(period_label, 4) OVER w AS l4,
         row_number() OVER (ORDER BY period DESC) AS rd
  FROM v WINDOW w AS (ORDER BY period)
)
SELECT period_label AS latest_label, c AS latest_count, val AS latest_value,
       COALESCE(l1, period_label) AS prev_label, COALESCE(l4, period_label) AS year_ago_label,
       CASE WHEN COALESCE(c1, c) = 0 THEN NULL ELSE (c / COALESCE(c1, c) - 1) * 100 END AS count_chg_1q_pct,
       CASE WHEN COALESCE(v1, val) = 0 THEN NULL ELSE (val / COALESCE(v1, val) - 1) * 100 END AS value_chg_1q_pct,
       CASE WHEN COALESCE(c4, c) = 0 THEN NULL ELSE (c / COALESCE(c4, c) - 1) * 100 END AS count_chg_4q_pct,
       CASE WHEN COALESCE(v4, val) = 0 THEN NULL ELSE (val / COALESCE(v4, val) - 1) * 100 END AS value_chg_4q_pct
FROM l WHERE rd = 1
