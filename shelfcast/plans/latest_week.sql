-- Highest ISO week number over the whole history.
SELECT CAST(max(weekofyear(transaction_date)) AS INTEGER) AS latest_week FROM transactions
