-- Mean weekly units per pair over its weeks among the last eight week numbers.
WITH s AS (@pair_statistics@)
SELECT internal_store_id, internal_product_id, baseline FROM s WHERE baseline IS NOT NULL
