-- Previous quantity over the 4-row rolling mean plus 0.00001.
SELECT row_pos, lag1_div_mean4 FROM (@window_features@)
