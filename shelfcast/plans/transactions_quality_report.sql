-- Defect counts of the raw sales feed.
WITH t AS (SELECT * FROM transactions),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM t)),
s AS (SELECT count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM t))
SELECT count(*) AS rows,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE isnan(quantity)) AS nan_quantity,
  count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
  count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
  count(*) FILTER (WHERE isfinite(quantity) AND quantity <> floor(quantity)) AS fractional_quantity,
  count(*) FILTER (WHERE gross_value IS NULL) AS null_value,
  count(*) - (SELECT n FROM d) AS repeated_rows,
  (SELECT n FROM d) - (SELECT n FROM s) AS resent_rows,
  count(*) FILTER (WHERE year(transaction_date) <> 2022) AS outside_year,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - transaction_date > 1) AS late_rows
FROM t
