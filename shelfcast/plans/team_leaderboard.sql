-- Teams ranked by the best WMAPE among their files; equal scores share a rank.
WITH s AS (@score_submissions@),
t AS (SELECT submission_id, min(submitted_at) AS submitted_at FROM forecast_submissions GROUP BY submission_id),
x AS (SELECT s.*, t.submitted_at FROM s JOIN t ON t.submission_id = s.submission_id),
files AS (SELECT team, count(DISTINCT submission_id) AS files FROM x GROUP BY team),
best AS (SELECT team, submission_id AS best_submission, wmape,
           row_number() OVER (PARTITION BY team ORDER BY wmape, submitted_at, submission_id) AS rn
         FROM x WHERE wmape IS NOT NULL),
b AS (SELECT team, best_submission, wmape, rank() OVER (ORDER BY wmape) AS rank FROM best WHERE rn = 1)
SELECT files.team, files.files, b.best_submission, b.wmape, b.rank
FROM files LEFT JOIN b ON b.team = files.team
