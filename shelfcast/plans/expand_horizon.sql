-- Each forecast pair's unrounded baseline on weeks 1 to 5.
WITH s AS (@pair_statistics@)
SELECT CAST(k.semana AS INTEGER) AS semana, internal_store_id AS pdv,
       internal_product_id AS produto, baseline
FROM s CROSS JOIN range(1, 6) AS k(semana)
WHERE total > 0 AND baseline IS NOT NULL
