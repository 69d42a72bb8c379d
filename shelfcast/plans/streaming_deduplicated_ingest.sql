-- Final clean table: one row per group of lines equal but for loaded_at, earliest load time.
SELECT * FROM (@deduplicated_transactions@)
