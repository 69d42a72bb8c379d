-- Units, revenue, lines and products for every choice among store, category and week, each level on its own.
WITH p AS (SELECT DISTINCT product_id, category FROM products),
t AS (
  SELECT internal_store_id, category, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
    CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS q, net_value, internal_product_id AS i
  FROM transactions LEFT JOIN p ON product_id = internal_product_id)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(internal_store_id) = 0 THEN 'store' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(week_start) = 0 THEN 'week' END), ''), 'all') AS level,
  internal_store_id, category, week_start, sum(q) AS units, sum(net_value) AS net_value, count(*) AS lines,
  count(DISTINCT i) AS products
FROM t GROUP BY CUBE (internal_store_id, category, week_start) HAVING count(*) > 0
