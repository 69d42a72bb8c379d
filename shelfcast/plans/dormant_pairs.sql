-- Eligible pairs without any recent week.
WITH s AS (@pair_statistics@)
SELECT internal_store_id, internal_product_id, total, last_week, mean_weekly
FROM s WHERE total > 0 AND baseline IS NULL
