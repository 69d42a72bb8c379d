-- The smallest five-week demand that covers 95% of a pair's periods, and its excess over the forecast.
WITH w AS (@full_weeks@),
e AS (SELECT internal_store_id AS pdv, internal_product_id AS produto, max(week) AS last_week,
        count(*) AS weeks FROM w GROUP BY ALL HAVING sum(quantity) > 0),
d AS (
  SELECT e.pdv, e.produto, a.week, sum(b.quantity) AS demand
  FROM e JOIN w a ON a.internal_store_id = e.pdv AND a.internal_product_id = e.produto
  JOIN w b ON b.internal_store_id = e.pdv AND b.internal_product_id = e.produto
    AND b.week BETWEEN a.week AND a.week + 28
  WHERE a.week <= e.last_week - 28 OR (e.weeks < 5 AND a.week = e.last_week - 7 * (e.weeks::INTEGER - 1))
  GROUP BY ALL),
r AS (SELECT pdv, produto, demand, count(*) OVER (PARTITION BY pdv, produto) AS periods,
        row_number() OVER (PARTITION BY pdv, produto ORDER BY demand) AS place FROM d),
t AS (SELECT pdv, produto, periods, greatest(min(demand), 0.0) AS target
      FROM r WHERE 100 * place >= 95 * periods GROUP BY ALL),
f AS (SELECT internal_store_id AS pdv, internal_product_id AS produto,
        5 * CAST(greatest(round_even(baseline, 0), 0) AS BIGINT) AS units
      FROM (@pair_statistics@) WHERE total > 0 AND baseline IS NOT NULL)
SELECT t.pdv, t.produto, periods, target, coalesce(units, 0) AS forecast_units,
  greatest(target - coalesce(units, 0), 0.0) AS safety_stock
FROM t LEFT JOIN f ON f.pdv = t.pdv AND f.produto = t.produto
