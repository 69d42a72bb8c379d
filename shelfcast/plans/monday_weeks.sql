-- Units per pair and week start over the 2022 history (shared step).
SELECT internal_store_id, internal_product_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS quantity
FROM transactions GROUP BY ALL
