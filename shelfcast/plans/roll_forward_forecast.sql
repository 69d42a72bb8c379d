-- Five weeks after the latest day of both feeds, from each pair's last eight seven-day blocks.
WITH t AS (
  SELECT internal_store_id AS pdv, internal_product_id AS produto, transaction_date AS d,
    CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS q
  FROM (SELECT * FROM transactions UNION ALL SELECT * FROM test_transactions)),
l AS (SELECT max(d) AS last FROM t),
w AS (SELECT pdv, produto, (last - d) // 7 AS back, sum(q) AS units FROM t, l GROUP BY ALL),
p AS (SELECT pdv, produto, avg(units) FILTER (back < 8) AS b FROM w GROUP BY ALL HAVING sum(units) > 0)
SELECT CAST(k AS INTEGER) AS semana, CAST(last + 1 + 7 * (CAST(k AS INTEGER) - 1) AS DATE) AS week_start,
  pdv, produto, CAST(greatest(round_even(b, 0), 0) AS BIGINT) AS quantidade
FROM p, l, range(1, 6) AS r(k) WHERE b IS NOT NULL
