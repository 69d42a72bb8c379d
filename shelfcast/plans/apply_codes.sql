-- Codes of every forecast pair (eligible, with a recent baseline).
WITH s AS (@pair_statistics@),
c AS (@id_codes@)
SELECT s.internal_store_id AS pdv, s.internal_product_id AS produto,
       cs.code AS store_code, cp.code AS product_code
FROM s
JOIN c AS cs ON cs.kind = 'store' AND cs.id = s.internal_store_id
JOIN c AS cp ON cp.kind = 'product' AND cp.id = s.internal_product_id
WHERE s.total > 0 AND s.baseline IS NOT NULL
