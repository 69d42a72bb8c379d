-- One row per group of rows equal except in loaded_at, keeping the earliest load time.
SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at
FROM transactions GROUP BY ALL
