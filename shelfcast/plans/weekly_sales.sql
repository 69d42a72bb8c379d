-- Units per store, product and ISO week number (year ignored); NULL/NaN quantity counts 0.
SELECT internal_store_id, internal_product_id,
       CAST(weekofyear(transaction_date) AS INTEGER) AS week,
       sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS quantity
FROM transactions
GROUP BY ALL
