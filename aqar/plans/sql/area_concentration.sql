-- Top-5 areas by units, their shares, the top-5 share, total units and the HHI over all areas.
WITH h AS (SELECT area_name_en AS holder, SUM(no_of_units) AS units FROM {clean_projects} p GROUP BY area_name_en),
t AS (SELECT SUM(units) AS total FROM h),
s AS (SELECT h.holder, h.units,
             CASE WHEN t.total = 0 THEN 0.0 ELSE h.units * 100.0 / t.total END AS share,
             CASE WHEN t.total = 0 THEN 0.0 ELSE (h.units * 1.0 / t.total) * (h.units * 1.0 / t.total) * 10000 END AS hhi_part,
             t.total,
             row_number() OVER (ORDER BY h.units DESC, h.holder) AS rk
      FROM h, t),
agg AS (SELECT SUM(hhi_part) AS hhi, SUM(share) FILTER (WHERE rk <= 5) AS top_n_share FROM s)
SELECT CAST(rk AS INTEGER) AS rank, holder, units, share, agg.top_n_share, total AS total_units, agg.hhi,
       CASE WHEN agg.hhi < 1500 THEN 'competitive' ELSE 'concentrated' END AS market_structure
FROM s, agg WHERE rk <= 5
