-- Recent-average forecasts from nine past Mondays against the five weeks that followed each.
WITH t AS (
  SELECT internal_store_id AS s, internal_product_id AS p, transaction_date AS d,
    CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS q
  FROM transactions),
o AS (
  SELECT CAST(min(d) AS DATE) AS origin
  FROM (SELECT unnest(generate_series(DATE '2022-03-01', DATE '2022-11-30', INTERVAL 1 DAY)) AS d)
  WHERE isodow(d) = 1 GROUP BY month(d)),
b AS (
  SELECT origin, s, p, avg(units) AS b
  FROM (SELECT origin, s, p, (origin - d - 1) // 7 AS back, sum(q) AS units
        FROM t JOIN o ON d < origin AND d >= origin - 56 GROUP BY ALL)
  GROUP BY ALL),
h AS (SELECT origin, s, p FROM t JOIN o ON d < origin GROUP BY ALL HAVING sum(q) > 0),
k AS (SELECT CAST(k AS INTEGER) AS week_ahead FROM range(1, 6) AS r(k)),
f AS (SELECT origin, week_ahead, s, p, greatest(round_even(b, 0), 0) AS forecast
      FROM b JOIN h USING (origin, s, p) CROSS JOIN k),
a AS (SELECT origin, week_ahead, s, p, sum(q) AS actual
      FROM t CROSS JOIN o CROSS JOIN k
      WHERE d >= origin + 7 * (week_ahead - 1) AND d < origin + 7 * week_ahead GROUP BY ALL),
j AS (SELECT origin, week_ahead, coalesce(forecast, 0.0) AS forecast, coalesce(actual, 0.0) AS actual
      FROM f FULL OUTER JOIN a USING (origin, week_ahead, s, p))
SELECT origin, week_ahead, coalesce(sum(forecast), 0.0) AS forecast_total,
  coalesce(sum(actual), 0.0) AS actual_total, coalesce(sum(abs(actual - forecast)), 0.0) AS abs_error,
  100 * sum(abs(actual - forecast)) / nullif(sum(actual), 0) AS wmape
FROM (SELECT * FROM o CROSS JOIN k) LEFT JOIN j USING (origin, week_ahead)
GROUP BY ALL
