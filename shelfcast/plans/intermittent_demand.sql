-- Smoothed sale sizes and gaps of pairs that sell, week by week, and their January errors.
WITH RECURSIVE w AS (@monday_weeks@),
v AS (SELECT *, row_number() OVER (PARTITION BY internal_store_id, internal_product_id ORDER BY week) AS i,
        count(*) OVER (PARTITION BY internal_store_id, internal_product_id) AS k,
        week - lag(week) OVER (PARTITION BY internal_store_id, internal_product_id ORDER BY week) AS days
      FROM w WHERE quantity > 0.000001),
r AS (
  SELECT internal_store_id AS s, internal_product_id AS p, i, k, quantity AS size,
    ((SELECT max(week) FROM w) - week + 7) / 7 / k AS gap
  FROM v WHERE i = 1
  UNION ALL
  SELECT s, p, v.i, r.k, size + 0.1 * (quantity - size), gap + 0.1 * (days / 7 - gap)
  FROM r JOIN v ON v.internal_store_id = s AND v.internal_product_id = p AND v.i = r.i + 1),
b AS (@recent_baseline@),
t AS (SELECT internal_store_id AS s, internal_product_id AS p FROM w GROUP BY ALL HAVING sum(quantity) > 0),
f AS (
  SELECT r.s AS pdv, r.p AS produto, r.k AS selling_weeks, size, gap, size / gap AS weekly_units,
    greatest(coalesce(baseline, 0.0), 0.0) AS baseline
  FROM r JOIN t ON t.s = r.s AND t.p = r.p
    LEFT JOIN b ON b.internal_store_id = r.s AND b.internal_product_id = r.p
  WHERE i = r.k),
a AS (@january_weekly_actuals@)
SELECT f.pdv, f.produto, selling_weeks, size, gap, weekly_units, baseline,
  sum(abs(coalesce(actual, 0.0) - weekly_units)) AS error, sum(abs(coalesce(actual, 0.0) - baseline)) AS baseline_error
FROM f CROSS JOIN range(1, 6) AS h(semana) LEFT JOIN a ON a.pdv = f.pdv AND a.produto = f.produto AND a.semana = h.semana
GROUP BY ALL
