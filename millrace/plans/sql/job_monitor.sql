-- Every job with today's status at 2024-12-31 12:00.
WITH p AS (
  SELECT *, sum(CASE WHEN files_found > 0 THEN 0 ELSE 1 END) OVER (PARTITION BY job_id, job_date ORDER BY poll_at, poll_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS misses
  FROM job_polls WHERE job_date = DATE '2024-12-31'
), ends AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id, job_date ORDER BY poll_at, poll_id) AS rn
                 FROM p WHERE files_found > 0 OR misses >= 6) WHERE rn = 1
), agg AS (
  SELECT job_id, job_date, max(job_name) AS job_name, min(poll_at) AS start_time, max(misses) AS all_misses FROM p GROUP BY 1, 2
), runs AS (
  SELECT a.job_id, a.job_name, a.job_date,
         CASE WHEN e.job_id IS NULL THEN 'PENDING' WHEN e.files_found > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
         CAST(CASE WHEN e.job_id IS NULL THEN a.all_misses ELSE e.misses END AS BIGINT) AS retry_count,
         a.start_time, e.poll_at AS end_time,
         date_diff('minute', date_trunc('minute', a.start_time), date_trunc('minute', e.poll_at)) AS duration_minutes
  FROM agg a LEFT JOIN ends e ON a.job_id = e.job_id AND a.job_date = e.job_date
),
jobs AS (SELECT job_id, max(job_name) AS job_name FROM job_polls GROUP BY 1)
SELECT j.job_id, j.job_name, coalesce(r.status, 'NOT_STARTED') AS status, coalesce(r.retry_count, 0) AS retry_count, r.start_time,
       CASE WHEN r.status = 'PENDING' THEN date_diff('minute', date_trunc('minute', r.start_time), TIMESTAMP '2024-12-31 12:00:00')
            ELSE r.duration_minutes END AS elapsed_minutes
FROM jobs j LEFT JOIN runs r ON j.job_id = r.job_id
