-- Every (file, week, store, product) of the union of a file's keys and all actual keys (shared step).
WITH a AS (@january_weekly_actuals@),
f AS (SELECT submission_id, semana, pdv, produto, CAST(max(coalesce(quantidade, 0)) AS DOUBLE) AS forecast
      FROM forecast_submissions WHERE semana BETWEEN 1 AND 5 GROUP BY ALL),
files AS (SELECT submission_id, first(team) AS team, min(submitted_at) AS submitted_at
          FROM forecast_submissions GROUP BY submission_id),
u AS (SELECT fl.submission_id, a.semana, a.pdv, a.produto FROM files AS fl CROSS JOIN a
      UNION
      SELECT submission_id, semana, pdv, produto FROM f)
SELECT u.submission_id, u.semana, u.pdv, u.produto,
  coalesce(a.actual, 0.0) AS actual, coalesce(f.forecast, 0.0) AS forecast
FROM u
LEFT JOIN a ON a.semana = u.semana AND a.pdv = u.pdv AND a.produto = u.produto
LEFT JOIN f ON f.submission_id = u.submission_id AND f.semana = u.semana
           AND f.pdv = u.pdv AND f.produto = u.produto
