-- The baseline forecast scored week by week against January 2023 actuals.
WITH f AS (@baseline_forecast@), a AS (@january_weekly_actuals@),
j AS (SELECT coalesce(f.semana, a.semana) AS semana,
        coalesce(CAST(f.quantidade AS DOUBLE), 0.0) AS fq, coalesce(a.actual, 0.0) AS aq
      FROM f FULL OUTER JOIN a ON a.semana = f.semana AND a.pdv = f.pdv AND a.produto = f.produto),
w AS (SELECT CAST(k.semana AS INTEGER) AS semana FROM range(1, 6) AS k(semana))
SELECT w.semana, coalesce(sum(fq), 0.0) AS forecast_total, coalesce(sum(aq), 0.0) AS actual_total,
  coalesce(sum(abs(aq - fq)), 0.0) AS abs_error,
  100 * (sum(abs(aq - fq)) / nullif(sum(aq), 0)) AS wmape
FROM w LEFT JOIN j ON j.semana = w.semana GROUP BY w.semana
