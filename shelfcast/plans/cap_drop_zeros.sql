-- Uncapped baseline forecast with the cap set to its non-zero row count.
WITH s AS (@pair_statistics@),
x AS (
  SELECT CAST(k.semana AS INTEGER) AS semana, internal_store_id AS pdv, internal_product_id AS produto,
         CAST(greatest(round_even(baseline, 0), 0) AS BIGINT) AS quantidade
  FROM s CROSS JOIN range(1, 6) AS k(semana) WHERE total > 0 AND baseline IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE quantidade > 0) AS cap FROM x)
SELECT x.* FROM x, c WHERE c.n <= c.cap OR x.quantidade > 0
