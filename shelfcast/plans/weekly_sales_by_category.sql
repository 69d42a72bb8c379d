-- Units, net revenue and lines per product category and ISO week start.
WITH p AS (SELECT DISTINCT product_id, category FROM products)
SELECT p.category, CAST(date_trunc('week', t.transaction_date) AS DATE) AS week_start,
  sum(CASE WHEN t.quantity IS NULL OR isnan(t.quantity) THEN 0.0 ELSE t.quantity END) AS units,
  sum(t.net_value) AS net_value, count(*) AS lines
FROM transactions t LEFT JOIN p ON p.product_id = t.internal_product_id
GROUP BY ALL
