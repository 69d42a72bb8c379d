-- Label and 22 features of the rows marked 'train' by the ordered split.
WITH f AS (@feature_table@), s AS (@ordered_split@)
SELECT f.row_pos, label, store_code, product_code, week, month, day_of_week, is_weekend,
  rolling_mean_4, rolling_std_4, rolling_mean_8, rolling_mean_12, rolling_min_4, rolling_max_4,
  lag_1, lag_2, lag_4, lag_8, lag_12, lag1_div_mean4, week_sin, week_cos, month_sin, month_cos
FROM f JOIN s ON s.row_pos = f.row_pos WHERE s.split = 'train'
