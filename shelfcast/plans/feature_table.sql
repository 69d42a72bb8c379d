-- Label and the 22 model features of every sales row, in model order.
WITH f AS (@window_features@),
c AS (@id_codes@)
SELECT f.row_pos, f.internal_store_id, f.internal_product_id, f.transaction_date,
  coalesce(f.q, 0.0) AS label, cs.code AS store_code, cp.code AS product_code,
  CAST(weekofyear(f.transaction_date) AS INTEGER) AS week,
  CAST(month(f.transaction_date) AS INTEGER) AS month,
  CAST(isodow(f.transaction_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(f.transaction_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  rolling_mean_4, rolling_std_4, rolling_mean_8, rolling_mean_12, rolling_min_4, rolling_max_4,
  lag_1, lag_2, lag_4, lag_8, lag_12, lag1_div_mean4,
  sin(2 * pi() * weekofyear(f.transaction_date) / 52) AS week_sin,
  cos(2 * pi() * weekofyear(f.transaction_date) / 52) AS week_cos,
  sin(2 * pi() * month(f.transaction_date) / 12) AS month_sin,
  cos(2 * pi() * month(f.transaction_date) / 12) AS month_cos
FROM f
JOIN c AS cs ON cs.kind = 'store' AND cs.id = f.internal_store_id
JOIN c AS cp ON cp.kind = 'product' AND cp.id = f.internal_product_id
