-- June-November rows in input order; the first n - ceil(0.2 n) train, the rest are unused.
WITH p AS (@positioned_transactions@),
c AS (SELECT row_pos, row_number() OVER (ORDER BY row_pos) AS k, count(*) OVER () AS n
      FROM p WHERE month(transaction_date) BETWEEN 6 AND 11)
SELECT row_pos, CASE WHEN k <= n - ceil(0.2 * n) THEN 'train' ELSE 'unused' END AS split FROM c
