-- Whole non-negative units of each forecast pair's baseline (halves to even).
WITH s AS (@pair_statistics@)
SELECT internal_store_id AS pdv, internal_product_id AS produto, baseline,
       CAST(greatest(round_even(baseline, 0), 0) AS BIGINT) AS units
FROM s WHERE total > 0 AND baseline IS NOT NULL
