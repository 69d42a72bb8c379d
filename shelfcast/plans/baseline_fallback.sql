-- Five-week forecast where dormant eligible pairs use their all-history weekly mean.
WITH s AS (@pair_statistics@),
f AS (
  SELECT internal_store_id AS pdv, internal_product_id AS produto,
         CAST(greatest(round_even(coalesce(baseline, mean_weekly), 0), 0) AS BIGINT) AS quantidade
  FROM s WHERE total > 0),
x AS (SELECT CAST(k.semana AS INTEGER) AS semana, pdv, produto, quantidade
      FROM f CROSS JOIN range(1, 6) AS k(semana)),
c AS (SELECT count(*) AS n FROM x),
y AS (SELECT x.* FROM x, c WHERE c.n <= 1500000 OR x.quantidade > 0),
z AS (SELECT *, row_number() OVER (ORDER BY semana, pdv, produto) AS rn FROM y)
SELECT semana, pdv, produto, quantidade FROM z WHERE rn <= 1500000
