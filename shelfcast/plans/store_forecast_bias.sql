-- Per store: baseline forecast and January actual units over the union of keys, signed bias and WMAPE.
WITH f AS (@baseline_forecast@), a AS (@january_weekly_actuals@),
j AS (SELECT coalesce(f.pdv, a.pdv) AS pdv,
        coalesce(CAST(f.quantidade AS DOUBLE), 0.0) AS fq, coalesce(a.actual, 0.0) AS aq
      FROM f FULL OUTER JOIN a ON a.semana = f.semana AND a.pdv = f.pdv AND a.produto = f.produto)
SELECT pdv, sum(fq) AS forecast_total, sum(aq) AS actual_total, sum(fq) - sum(aq) AS bias,
  100 * ((sum(fq) - sum(aq)) / nullif(sum(aq), 0)) AS bias_pct,
  100 * (sum(abs(aq - fq)) / nullif(sum(aq), 0)) AS wmape
FROM j GROUP BY pdv
