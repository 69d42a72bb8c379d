-- Dense 0-based codes of store and product ids in code-point order.
SELECT 'store' AS kind, id, row_number() OVER (ORDER BY id) - 1 AS code
FROM (SELECT DISTINCT internal_store_id AS id FROM transactions)
UNION ALL
SELECT 'product' AS kind, id, row_number() OVER (ORDER BY id) - 1 AS code
FROM (SELECT DISTINCT internal_product_id AS id FROM transactions)
