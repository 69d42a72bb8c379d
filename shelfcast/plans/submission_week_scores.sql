-- WMAPE of every submitted file for each week 1 to 5.
WITH e AS (@submission_errors@),
g AS (SELECT submission_id, CAST(k.semana AS INTEGER) AS semana
      FROM (SELECT DISTINCT submission_id FROM forecast_submissions) CROSS JOIN range(1, 6) AS k(semana))
SELECT g.submission_id, g.semana,
  coalesce(sum(abs(e.actual - e.forecast)), 0.0) AS abs_error,
  coalesce(sum(e.actual), 0.0) AS actual_total,
  100 * (sum(abs(e.actual - e.forecast)) / nullif(sum(e.actual), 0)) AS wmape
FROM g LEFT JOIN e ON e.submission_id = g.submission_id AND e.semana = g.semana
GROUP BY g.submission_id, g.semana
