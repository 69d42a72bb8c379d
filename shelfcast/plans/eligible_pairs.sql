-- Pairs with positive net units, and whether they have a recent baseline.
WITH s AS (@pair_statistics@)
SELECT internal_store_id, internal_product_id, total, baseline IS NOT NULL AS has_baseline
FROM s WHERE total > 0
