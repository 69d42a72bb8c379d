-- Uncapped baseline forecast capped at half its rows: zeros dropped, then cut in key order.
WITH s AS (@pair_statistics@),
x AS (
  SELECT CAST(k.semana AS INTEGER) AS semana, internal_store_id AS pdv, internal_product_id AS produto,
         CAST(greatest(round_even(baseline, 0), 0) AS BIGINT) AS quantidade
  FROM s CROSS JOIN range(1, 6) AS k(semana) WHERE total > 0 AND baseline IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) // 2 AS cap FROM x),
y AS (SELECT x.* FROM x, c WHERE c.n <= c.cap OR x.quantidade > 0),
z AS (SELECT *, row_number() OVER (ORDER BY semana, pdv, produto) AS rn FROM y)
SELECT semana, pdv, produto, quantidade FROM z, c WHERE rn <= c.cap
