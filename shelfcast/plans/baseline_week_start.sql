-- Recent baseline with weeks keyed by the Monday that starts them.
WITH w AS (
  SELECT internal_store_id, internal_product_id,
         CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
         sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS quantity
  FROM transactions GROUP BY ALL),
l AS (SELECT max(week_start) AS latest FROM w)
SELECT internal_store_id, internal_product_id, avg(quantity) AS baseline
FROM w WHERE week_start > (SELECT latest FROM l) - INTERVAL 56 DAY
GROUP BY ALL
