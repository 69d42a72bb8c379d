-- December rows: actual units, stand-in model forecast (4-row mean) and pair baseline (shared step).
WITH f AS (@window_features@), s AS (@pair_statistics@)
SELECT f.row_pos, f.internal_store_id, f.internal_product_id, coalesce(f.q, 0.0) AS actual,
       f.rolling_mean_4 AS model_forecast, coalesce(s.baseline, 0.0) AS baseline
FROM f LEFT JOIN s ON s.internal_store_id = f.internal_store_id
                  AND s.internal_product_id = f.internal_product_id
WHERE month(f.transaction_date) = 12
