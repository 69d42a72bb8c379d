-- Weekly units by store premise and the on-premise share of on plus off.
WITH m AS (@store_master@),
u AS (
  SELECT CAST(date_trunc('week', t.transaction_date) AS DATE) AS week_start,
    coalesce(m.premise_kind, 'unknown') AS kind,
    CASE WHEN t.quantity IS NULL OR isnan(t.quantity) THEN 0.0 ELSE t.quantity END AS q
  FROM transactions t LEFT JOIN m ON m.store_id = t.internal_store_id),
w AS (
  SELECT week_start,
    coalesce(sum(q) FILTER (WHERE kind = 'on'), 0.0) AS on_units,
    coalesce(sum(q) FILTER (WHERE kind = 'off'), 0.0) AS off_units,
    coalesce(sum(q) FILTER (WHERE kind = 'unknown'), 0.0) AS unknown_units
  FROM u GROUP BY week_start)
SELECT *, on_units / nullif(on_units + off_units, 0) AS on_share FROM w
