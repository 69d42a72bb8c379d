-- Final weekly units and lines per pair and ISO week start once every line has arrived.
SELECT internal_store_id, internal_product_id,
  CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units,
  count(*) AS lines
FROM transactions GROUP BY ALL
