-- Mean weekly units per pair over all of its weeks with a row.
WITH s AS (@pair_statistics@)
SELECT internal_store_id, internal_product_id, mean_weekly, weeks FROM s
