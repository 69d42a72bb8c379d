-- Store master, one row per store, category and premise trimmed and lower-cased (shared step).
SELECT DISTINCT store_id,
  nullif(lower(regexp_replace(store_category, '^\s+|\s+$', '', 'g')), '') AS store_category,
  CASE lower(regexp_replace(premise, '^\s+|\s+$', '', 'g'))
    WHEN 'on premise' THEN 'on' WHEN 'off premise' THEN 'off' ELSE 'unknown' END AS premise_kind
FROM stores
