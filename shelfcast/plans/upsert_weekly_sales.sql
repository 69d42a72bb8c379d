-- Weekly units and lines per pair and ISO week start over 2022 and January 2023 sales together.
SELECT internal_store_id, internal_product_id,
  CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS quantity,
  count(*) AS lines
FROM (SELECT * FROM transactions UNION ALL SELECT * FROM test_transactions)
GROUP BY ALL
