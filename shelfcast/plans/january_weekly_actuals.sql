-- Actual units and lines per store, product and January 2023 week (days 1-7 are week 1).
SELECT internal_store_id AS pdv, internal_product_id AS produto,
  CAST(1 + floor((day(transaction_date) - 1) / 7) AS INTEGER) AS semana,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS actual,
  count(*) AS lines
FROM test_transactions
WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
GROUP BY ALL
