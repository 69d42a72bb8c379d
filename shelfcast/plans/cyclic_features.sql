-- Sine and cosine of each distinct sale day's ISO week (period 52) and month (period 12).
SELECT transaction_date,
  sin(2 * pi() * weekofyear(transaction_date) / 52) AS week_sin,
  cos(2 * pi() * weekofyear(transaction_date) / 52) AS week_cos,
  sin(2 * pi() * month(transaction_date) / 12) AS month_sin,
  cos(2 * pi() * month(transaction_date) / 12) AS month_cos
FROM (SELECT DISTINCT transaction_date FROM transactions)
