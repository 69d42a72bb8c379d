-- Baseline forecast units and rows per product category and week.
WITH f AS (@baseline_forecast@), p AS (SELECT DISTINCT product_id, category FROM products)
SELECT p.category, f.semana, CAST(sum(f.quantidade) AS BIGINT) AS units, count(*) AS pairs
FROM f LEFT JOIN p ON p.product_id = f.produto GROUP BY ALL
