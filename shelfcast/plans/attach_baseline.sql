-- Every December row with its pair's recent baseline, 0 without one.
SELECT row_pos, internal_store_id, internal_product_id, actual, baseline FROM (@holdout_rows@)
