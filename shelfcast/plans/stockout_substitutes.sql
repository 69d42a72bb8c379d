-- Other products of a category that sold more than usual while one was missing from a store.
WITH g AS (@suspected_stockouts@),
c AS (SELECT DISTINCT product_id, category FROM products),
t AS (
  SELECT internal_store_id AS s, internal_product_id AS p, category,
    CAST(date_trunc('week', transaction_date) AS DATE) AS week,
    sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS q
  FROM transactions JOIN c ON product_id = internal_product_id GROUP BY ALL),
u AS (
  SELECT internal_store_id, internal_product_id, gap_start, gap_end, t.p AS substitute_id, any_value(weeks) AS weeks,
    coalesce(sum(q) FILTER (week >= gap_start - 28 AND week < gap_start), 0) / 4 AS usual_units,
    coalesce(sum(q) FILTER (week BETWEEN gap_start AND gap_end), 0) AS gap_units
  FROM g JOIN c ON c.product_id = internal_product_id
    JOIN t ON t.s = internal_store_id AND t.category = c.category AND t.p <> internal_product_id
  GROUP BY ALL)
SELECT internal_store_id, internal_product_id, gap_start, gap_end, substitute_id, usual_units, gap_units,
  gap_units - weeks * usual_units AS extra_units
FROM u WHERE gap_units - weeks * usual_units > 0.000001
