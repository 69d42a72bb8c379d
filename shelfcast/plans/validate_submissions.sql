-- Format defects of every submitted file.
WITH s AS (SELECT * FROM forecast_submissions),
b AS (SELECT submission_id, count(*) AS lines,
        count(*) FILTER (WHERE semana NOT BETWEEN 1 AND 5) AS bad_week,
        count(*) FILTER (WHERE quantidade IS NULL) AS null_quantity,
        count(*) FILTER (WHERE quantidade < 0) AS negative_quantity
      FROM s GROUP BY submission_id),
d AS (SELECT submission_id, count(*) AS n FROM (SELECT DISTINCT * FROM s) GROUP BY submission_id),
c AS (SELECT submission_id, count(*) AS conflicting_keys FROM (
        SELECT submission_id, semana, pdv, produto FROM s WHERE semana BETWEEN 1 AND 5
        GROUP BY ALL HAVING count(DISTINCT quantidade) + max(CASE WHEN quantidade IS NULL THEN 1 ELSE 0 END) > 1)
      GROUP BY submission_id),
u AS (SELECT submission_id, count(*) AS unknown_pairs FROM (
        SELECT DISTINCT submission_id, pdv, produto FROM s
        WHERE (pdv, produto) NOT IN (SELECT (internal_store_id, internal_product_id) FROM transactions))
      GROUP BY submission_id)
SELECT b.submission_id, b.lines, b.bad_week, b.null_quantity, b.negative_quantity,
  b.lines - d.n AS repeated_lines,
  coalesce(c.conflicting_keys, 0) AS conflicting_keys,
  coalesce(u.unknown_pairs, 0) AS unknown_pairs,
  (b.bad_week = 0 AND b.null_quantity = 0 AND b.negative_quantity = 0 AND b.lines - d.n = 0
   AND coalesce(c.conflicting_keys, 0) = 0 AND coalesce(u.unknown_pairs, 0) = 0) AS valid
FROM b JOIN d ON d.submission_id = b.submission_id
LEFT JOIN c ON c.submission_id = b.submission_id
LEFT JOIN u ON u.submission_id = b.submission_id
