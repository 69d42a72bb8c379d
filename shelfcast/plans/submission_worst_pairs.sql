-- The ten pairs with the largest January absolute error of every submitted file.
WITH e AS (@submission_errors@),
p AS (SELECT submission_id, pdv, produto, sum(abs(actual - forecast)) AS abs_error FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY abs_error DESC, pdv, produto) AS rank FROM p)
SELECT submission_id, CAST(rank AS INTEGER) AS rank, pdv, produto, abs_error FROM r WHERE rank <= 10
