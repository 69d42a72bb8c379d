-- Pairs new in January with the mean baseline of the stores that sell the product, alike ones first.
WITH n AS (@new_pairs_in_january@), m AS (@store_master@), s AS (@pair_statistics@),
peers AS (
  SELECT n.pdv, n.produto, s.baseline, coalesce(c.store_category = mine.store_category, false) AS alike
  FROM n JOIN s ON s.internal_product_id = n.produto AND s.total > 0 AND s.baseline IS NOT NULL
  LEFT JOIN m mine ON mine.store_id = n.pdv
  LEFT JOIN m c ON c.store_id = s.internal_store_id),
g AS (
  SELECT pdv, produto, count(*) FILTER (alike) AS near, count(*) AS everywhere,
    avg(baseline) FILTER (alike) AS near_mean, avg(baseline) AS mean
  FROM peers GROUP BY ALL)
SELECT n.pdv, n.produto,
  CASE WHEN g.pdv IS NULL THEN 'none' WHEN near > 0 THEN 'category' ELSE 'all' END AS basis,
  CASE WHEN g.pdv IS NULL THEN 0 WHEN near > 0 THEN near ELSE everywhere END AS peers,
  CASE WHEN g.pdv IS NOT NULL THEN greatest(coalesce(near_mean, mean), 0.0) END AS weekly_units
FROM n LEFT JOIN g ON g.pdv = n.pdv AND g.produto = n.produto
