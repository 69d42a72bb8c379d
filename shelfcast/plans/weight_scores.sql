-- December WMAPE of weight * stand-in model + (1 - weight) * baseline for weights 0.0 to 1.0.
WITH h AS (@holdout_rows@), w AS (SELECT k / 10 AS weight FROM range(0, 11) AS t(k))
SELECT weight,
  100 * (sum(abs(actual - (weight * model_forecast + (1 - weight) * baseline))) / nullif(sum(actual), 0)) AS wmape
FROM w CROSS JOIN h GROUP BY weight
