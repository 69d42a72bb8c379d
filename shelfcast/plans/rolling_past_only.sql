-- Rolling features and momentum over the rows before each row only.
WITH p AS (@positioned_transactions@),
r AS (
  SELECT row_pos,
    avg(q) OVER w4 AS m4, stddev_samp(q) OVER w4 AS s4, avg(q) OVER w8 AS m8, avg(q) OVER w12 AS m12,
    min(q) OVER w4 AS mn4, max(q) OVER w4 AS mx4, lag(q, 1) OVER w AS l1
  FROM p
  WINDOW w AS (PARTITION BY internal_store_id, internal_product_id ORDER BY row_pos),
         w4 AS (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w8 AS (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
         w12 AS (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT row_pos,
  coalesce(m4, 0.0) AS rolling_mean_4, coalesce(s4, 0.0) AS rolling_std_4,
  coalesce(m8, 0.0) AS rolling_mean_8, coalesce(m12, 0.0) AS rolling_mean_12,
  coalesce(mn4, 0.0) AS rolling_min_4, coalesce(mx4, 0.0) AS rolling_max_4,
  coalesce(l1 / nullif(m4 + 0.00001, 0), 0.0) AS lag1_div_mean4
FROM r
