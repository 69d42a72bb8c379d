-- The stand-in feature row of every forecast pair: week 1, month 1, history replaced by the baseline.
WITH s AS (@pair_statistics@), c AS (@id_codes@)
SELECT s.internal_store_id AS pdv, s.internal_product_id AS produto,
  cs.code AS store_code, cp.code AS product_code,
  1 AS week, 1 AS month, 0 AS day_of_week, 0 AS is_weekend,
  baseline AS rolling_mean_4, 0.0::DOUBLE AS rolling_std_4, baseline AS rolling_mean_8,
  baseline AS rolling_mean_12, baseline AS rolling_min_4, baseline AS rolling_max_4,
  baseline AS lag_1, baseline AS lag_2, baseline AS lag_4, baseline AS lag_8, baseline AS lag_12,
  1.0::DOUBLE AS lag1_div_mean4,
  sin(2 * pi() / 52) AS week_sin, cos(2 * pi() / 52) AS week_cos,
  sin(2 * pi() / 12) AS month_sin, cos(2 * pi() / 12) AS month_cos
FROM s
JOIN c AS cs ON cs.kind = 'store' AND cs.id = s.internal_store_id
JOIN c AS cp ON cp.kind = 'product' AND cp.id = s.internal_product_id
WHERE s.total > 0 AND s.baseline IS NOT NULL
