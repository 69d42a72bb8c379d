-- ISO week, month, year, weekday (Monday 0) and weekend flag of every distinct sale day.
SELECT transaction_date,
  CAST(weekofyear(transaction_date) AS INTEGER) AS week,
  CAST(month(transaction_date) AS INTEGER) AS month,
  CAST(year(transaction_date) AS INTEGER) AS year,
  CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(transaction_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT DISTINCT transaction_date FROM transactions)
