-- January prices per pair and day, with the price of the latest earlier day that has one.
WITH d AS (
  SELECT internal_store_id, internal_product_id, transaction_date AS date, sum(gross_value) / sum(quantity) AS price
  FROM (SELECT * FROM transactions UNION ALL SELECT * FROM test_transactions)
  WHERE quantity > 0 AND NOT isnan(quantity) AND gross_value > 0 AND NOT isnan(gross_value)
  GROUP BY ALL)
SELECT d.internal_store_id, d.internal_product_id, d.date, d.price, e.date AS previous_date, e.price AS previous_price,
  100 * (d.price - e.price) / e.price AS change_pct
FROM d ASOF LEFT JOIN d e ON e.internal_store_id = d.internal_store_id
  AND e.internal_product_id = d.internal_product_id AND e.date < d.date
WHERE d.date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
