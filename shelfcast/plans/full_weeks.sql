-- Weekly units of every pair from its first week to the latest week of all, zeros included (shared step).
WITH w AS (@monday_weeks@),
p AS (SELECT internal_store_id, internal_product_id, min(week) AS first_week FROM w GROUP BY ALL),
g AS (SELECT internal_store_id, internal_product_id,
        CAST(unnest(generate_series(first_week, (SELECT max(week) FROM w), INTERVAL 7 DAY)) AS DATE) AS week
      FROM p)
SELECT g.*, coalesce(w.quantity, 0.0) AS quantity
FROM g LEFT JOIN w USING (internal_store_id, internal_product_id, week)
