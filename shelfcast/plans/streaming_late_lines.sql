-- Lines, lines loaded more than a day late, and the longest delay per sale week.
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, count(*) AS lines,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - transaction_date > 1) AS late_lines,
  CAST(max(CAST(loaded_at AS DATE) - transaction_date) AS INTEGER) AS max_delay
FROM transactions GROUP BY ALL
