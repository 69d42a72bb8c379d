-- Units, lines and distinct stores per distributor and ISO week start.
SELECT distributor_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units,
  count(*) AS lines, count(DISTINCT internal_store_id) AS stores
FROM transactions GROUP BY ALL
