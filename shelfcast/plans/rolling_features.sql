-- Rolling mean, deviation, minimum and maximum over each pair's last 4, 8 and 12 rows.
SELECT row_pos, internal_store_id, internal_product_id, rolling_mean_4, rolling_std_4,
       rolling_mean_8, rolling_mean_12, rolling_min_4, rolling_max_4
FROM (@window_features@)
