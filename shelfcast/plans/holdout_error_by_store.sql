-- December baseline error per store.
SELECT internal_store_id, count(*) AS rows, sum(actual) AS actual,
  sum(abs(actual - baseline)) AS abs_error,
  100 * (sum(abs(actual - baseline)) / nullif(sum(actual), 0)) AS wmape
FROM (@holdout_rows@) GROUP BY internal_store_id
