-- Units, active stores and lines per normalised store category and ISO week start.
WITH m AS (@store_master@)
SELECT m.store_category, CAST(date_trunc('week', t.transaction_date) AS DATE) AS week_start,
  sum(CASE WHEN t.quantity IS NULL OR isnan(t.quantity) THEN 0.0 ELSE t.quantity END) AS units,
  count(DISTINCT t.internal_store_id) AS stores, count(*) AS lines
FROM transactions t LEFT JOIN m ON m.store_id = t.internal_store_id
GROUP BY ALL
