-- Stores that sell but are absent from the store master.
SELECT internal_store_id, count(*) AS lines,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units
FROM transactions
WHERE internal_store_id NOT IN (SELECT store_id FROM stores)
GROUP BY internal_store_id
