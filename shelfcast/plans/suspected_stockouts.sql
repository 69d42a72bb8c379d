-- Runs of weeks without sales right after four or more selling weeks, while the store was trading.
WITH w AS (@full_weeks@),
s AS (SELECT *, quantity > 0.000001 AS sells FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY internal_store_id, internal_product_id ORDER BY week)
          - row_number() OVER (PARTITION BY internal_store_id, internal_product_id, sells ORDER BY week) AS run
      FROM s),
g AS (SELECT internal_store_id AS st, internal_product_id AS pr, sells, run,
        min(week) AS a, max(week) AS z, count(*) AS n FROM r GROUP BY ALL),
b AS (SELECT gap.st, gap.pr, gap.a, gap.z FROM g gap JOIN g before
      ON before.st = gap.st AND before.pr = gap.pr AND before.sells AND before.z = gap.a - 7 AND before.n >= 4
      WHERE NOT gap.sells),
u AS (SELECT b.*, avg(w.quantity) AS usual FROM b JOIN w
      ON w.internal_store_id = b.st AND w.internal_product_id = b.pr AND w.week BETWEEN b.a - 28 AND b.a - 7
      GROUP BY ALL),
o AS (SELECT DISTINCT internal_store_id AS st, CAST(date_trunc('week', transaction_date) AS DATE) AS week
      FROM transactions)
SELECT u.st AS internal_store_id, u.pr AS internal_product_id, u.a AS gap_start, u.z AS gap_end,
  u.z = (SELECT max(week) FROM o) AS open, count(*) AS weeks, usual AS usual_units,
  count(*) * usual AS lost_units
FROM u JOIN o ON o.st = u.st AND o.week BETWEEN u.a AND u.z
GROUP BY u.st, u.pr, u.a, u.z, usual
