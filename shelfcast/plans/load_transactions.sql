-- The feed with NaN quantity as NULL and the sale day as a timestamp.
SELECT internal_store_id, internal_product_id, distributor_id, transaction_date, reference_date,
  CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
  gross_value, net_value, gross_profit, discount, taxes, loaded_at,
  CAST(transaction_date AS TIMESTAMP) AS date
FROM transactions
