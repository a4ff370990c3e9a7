-- Mean Sales value share per type over the first and last four quarters, and the shift.
WITH s AS (SELECT * FROM {transaction_summary} x WHERE transaction_group = 'Sales'),
t AS (SELECT period, SUM(value_aed) AS total FROM s GROUP BY period),
sh AS (SELECT s.period, s.property_type, CASE WHEN t.total = 0 THEN NULL ELSE s.value_aed / t.total * 100 END AS share
       FROM s JOIN t USING (period)),
p AS (SELECT period, row_number() OVER (ORDER BY period) AS a, row_number() OVER (ORDER BY period DESC) AS d
      FROM (SELECT DISTINCT period FROM sh) q),
j AS (SELECT sh.property_type, sh.share, p.a, p.d FROM sh JOIN p USING (period) WHERE sh.share IS NOT NULL)
SELECT property_type, AVG(share) FILTER (WHERE a <= 4) AS early_share, AVG(share) FILTER (WHERE d <= 4) AS recent_share,
       AVG(share) FILTER (WHERE d <= 4) - AVG(share) FILTER (WHERE a <= 4) AS shift
FROM j GROUP BY property_type
