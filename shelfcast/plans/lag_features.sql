-- Quantity of each pair's 1st, 2nd, 4th, 8th and 12th preceding row, 0 when missing.
SELECT row_pos, internal_store_id, internal_product_id, lag_1, lag_2, lag_4, lag_8, lag_12
FROM (@window_features@)
