-- Final recent-average baseline once every line has arrived.
SELECT * FROM (@recent_baseline@)
