-- December WMAPE of the stand-in model (4-row rolling mean) and of the baseline.
SELECT count(*) AS rows,
  100 * (sum(abs(actual - model_forecast)) / nullif(sum(actual), 0)) AS model_wmape,
  100 * (sum(abs(actual - baseline)) / nullif(sum(actual), 0)) AS baseline_wmape
FROM (@holdout_rows@)
