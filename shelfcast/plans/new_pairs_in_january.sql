-- Pairs with January 2023 sales and no sales line at all in the 2022 history.
SELECT internal_store_id AS pdv, internal_product_id AS produto, count(*) AS lines,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units,
  min(transaction_date) AS first_date
FROM test_transactions
WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
  AND (internal_store_id, internal_product_id) NOT IN
      (SELECT (internal_store_id, internal_product_id) FROM transactions)
GROUP BY ALL
