-- Net units and line count per pair.
SELECT internal_store_id, internal_product_id,
       sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS total,
       count(*) AS lines
FROM transactions GROUP BY ALL
