-- Lines, units and money totals per pair.
SELECT internal_store_id, internal_product_id, count(*) AS lines,
  sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS units,
  sum(gross_value) AS gross_value, sum(discount) AS discount, sum(taxes) AS taxes,
  sum(net_value) AS net_value, sum(gross_profit) AS gross_profit
FROM transactions GROUP BY ALL
