-- Final net units, lines and eligibility per pair once every line has arrived.
SELECT internal_store_id, internal_product_id, total, lines, total > 0 AS eligible
FROM (@pair_totals@)
