-- Window features with each pair's rows ordered by sale date, then input position.
WITH p AS (@positioned_transactions@),
r AS (
  SELECT row_pos,
    avg(q) OVER w4 AS m4, stddev_samp(q) OVER w4 AS s4, avg(q) OVER w8 AS m8, avg(q) OVER w12 AS m12,
    min(q) OVER w4 AS mn4, max(q) OVER w4 AS mx4,
    lag(q, 1) OVER w AS l1, lag(q, 2) OVER w AS l2, lag(q, 4) OVER w AS l4,
    lag(q, 8) OVER w AS l8, lag(q, 12) OVER w AS l12
  FROM p
  WINDOW w AS (PARTITION BY internal_store_id, internal_product_id ORDER BY transaction_date, row_pos),
         w4 AS (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         w8 AS (w ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
         w12 AS (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT row_pos,
  coalesce(m4, 0.0) AS rolling_mean_4, coalesce(s4, 0.0) AS rolling_std_4,
  coalesce(m8, 0.0) AS rolling_mean_8, coalesce(m12, 0.0) AS rolling_mean_12,
  coalesce(mn4, 0.0) AS rolling_min_4, coalesce(mx4, 0.0) AS rolling_max_4,
  coalesce(l1, 0.0) AS lag_1, coalesce(l2, 0.0) AS lag_2, coalesce(l4, 0.0) AS lag_4,
  coalesce(l8, 0.0) AS lag_8, coalesce(l12, 0.0) AS lag_12,
  coalesce(l1 / nullif(m4 + 0.00001, 0), 0.0) AS lag1_div_mean4
FROM r
