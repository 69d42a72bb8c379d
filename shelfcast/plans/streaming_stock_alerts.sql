-- January keys whose actual units exceed the baseline forecast, which is 0 where there is none.
WITH a AS (@january_weekly_actuals@),
f AS (SELECT internal_store_id AS pdv, internal_product_id AS produto,
        CAST(greatest(round_even(baseline, 0), 0) AS BIGINT) AS units
      FROM (@pair_statistics@) WHERE total > 0 AND baseline IS NOT NULL)
SELECT a.semana, a.pdv, a.produto, a.actual, coalesce(f.units, 0) AS forecast,
  a.actual - coalesce(f.units, 0) AS excess
FROM a LEFT JOIN f ON f.pdv = a.pdv AND f.produto = a.produto
WHERE a.actual - coalesce(f.units, 0) > 0.000001
