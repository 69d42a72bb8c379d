-- Per-pair statistics over weekly sums; reused by several queries (not a query itself).
WITH w AS (
  SELECT internal_store_id, internal_product_id,
         CAST(weekofyear(transaction_date) AS INTEGER) AS week,
         sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS quantity,
         count(*) AS lines
  FROM transactions GROUP BY ALL),
l AS (SELECT max(week) AS latest FROM w)
SELECT internal_store_id, internal_product_id,
       sum(quantity) AS total, sum(lines) AS lines, count(*) AS weeks,
       avg(quantity) AS mean_weekly,
       avg(CASE WHEN week > (SELECT latest FROM l) - 8 THEN quantity END) AS baseline,
       CAST(max(week) AS INTEGER) AS last_week
FROM w GROUP BY ALL
