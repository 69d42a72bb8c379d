-- Runs of 14 days or more without any line of a store, up to the latest day of all.
WITH d AS (SELECT DISTINCT internal_store_id, transaction_date AS day FROM transactions),
n AS (SELECT *, lead(day) OVER (PARTITION BY internal_store_id ORDER BY day) AS next_sale FROM d)
SELECT internal_store_id, day AS last_sale, next_sale,
  CAST(coalesce(next_sale - 1, (SELECT max(day) FROM d)) - day AS INTEGER) AS silent_days
FROM n WHERE coalesce(next_sale - 1, (SELECT max(day) FROM d)) - day >= 14
