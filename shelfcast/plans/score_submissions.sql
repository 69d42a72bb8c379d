-- WMAPE of every submitted file over the union of its keys and the actual keys.
WITH e AS (@submission_errors@),
files AS (SELECT submission_id, first(team) AS team FROM forecast_submissions GROUP BY submission_id)
SELECT files.submission_id, files.team,
  coalesce(sum(abs(e.actual - e.forecast)), 0.0) AS abs_error,
  coalesce(sum(e.actual), 0.0) AS actual_total,
  coalesce(sum(e.forecast), 0.0) AS forecast_total,
  100 * (sum(abs(e.actual - e.forecast)) / nullif(sum(e.actual), 0)) AS wmape
FROM files LEFT JOIN e ON e.submission_id = files.submission_id
GROUP BY files.submission_id, files.team
