-- Products sold but absent from the product master.
SELECT internal_product_id, count(*) AS lines,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units
FROM transactions
WHERE internal_product_id NOT IN (SELECT product_id FROM products)
GROUP BY internal_product_id
