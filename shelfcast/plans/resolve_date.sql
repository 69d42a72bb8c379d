-- Input position within its feed, ids and the sale day as a timestamp, for every row of both feeds.
SELECT 'transactions' AS feed, row_number() OVER () - 1 AS row_pos,
  internal_store_id, internal_product_id, CAST(transaction_date AS TIMESTAMP) AS date
FROM transactions
UNION ALL
SELECT 'test_transactions', row_number() OVER () - 1,
  internal_store_id, internal_product_id, CAST(transaction_date AS TIMESTAMP)
FROM test_transactions
