-- Gross and net revenue, lines and units per store and accounting month.
SELECT internal_store_id, reference_date, sum(gross_value) AS gross_value, sum(net_value) AS net_value,
  count(*) AS lines,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units
FROM transactions GROUP BY ALL
