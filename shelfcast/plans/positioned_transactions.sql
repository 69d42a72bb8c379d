-- Every sales row with its 0-based input position and NaN quantity as NULL (shared step).
SELECT *, row_number() OVER () - 1 AS row_pos,
       CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS q
FROM transactions
