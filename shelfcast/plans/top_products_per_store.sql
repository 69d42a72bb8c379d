-- Each store's three products with the most net units (ties by product id).
WITH u AS (
  SELECT internal_store_id, internal_product_id,
    sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units
  FROM transactions GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY internal_store_id ORDER BY units DESC, internal_product_id) AS rank FROM u)
SELECT internal_store_id, CAST(rank AS INTEGER) AS rank, internal_product_id, units FROM r WHERE rank <= 3
