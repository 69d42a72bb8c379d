-- First five rows of the baseline forecast in (week, store, product) order.
SELECT * FROM (@baseline_forecast@) ORDER BY semana, pdv, produto LIMIT 5
