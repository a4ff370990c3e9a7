-- Clean transactions: strip cells, derive the quarter number, keep valid rows, first row per key.
WITH s AS (
  SELECT source_row,
         trim(year, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS y,
         trim(quarter, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS q,
         trim(quarter_number, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS qn,
         trim(property_type, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS pt,
         trim(transaction_group, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS tg,
         trim(measure, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS ms,
         trim(amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS am
  FROM deal_stats
), p AS (
  SELECT source_row, pt, tg, ms, NULLIF(q, '') AS q,
         CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS BIGINT) END AS yr,
         COALESCE(CASE WHEN regexp_full_match(qn, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(qn AS DOUBLE) END,
                  CASE q WHEN 'First Quarter' THEN 1 WHEN 'Second Quarter' THEN 2
                         WHEN 'Third Quarter' THEN 3 WHEN 'Fourth Quarter' THEN 4 END) AS qnum,
         CASE WHEN regexp_full_match(am, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(am AS DOUBLE) END AS amt
  FROM s
), v AS (
  SELECT *, row_number() OVER (PARTITION BY yr, qnum, pt, tg, ms ORDER BY source_row) AS rn
  FROM p
  WHERE yr BETWEEN 1990 AND 2100 AND q IS NOT NULL AND qnum IN (1, 2, 3, 4)
    AND pt IN ('Units', 'Building', 'Land', 'Villa') AND tg IN ('Sales', 'Mortgages', 'Other')
    AND ms IN ('Value', 'Number') AND amt >= 0
)
SELECT CAST(row_number() OVER (ORDER BY yr + (qnum - 1) / 4.0, pt, tg, ms) AS INTEGER) AS id,
       CAST(yr AS INTEGER) AS year, q AS quarter, CAST(qnum AS INTEGER) AS quarter_number,
       pt AS property_type, tg AS transaction_group, ms AS measure, amt AS amount,
       yr + (qnum - 1) / 4.0 AS period,
       CAST(yr AS VARCHAR) || 'Q' || CAST(CAST(qnum AS INTEGER) AS VARCHAR) AS period_label
FROM v WHERE rn = 1
