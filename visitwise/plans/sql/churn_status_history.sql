-- Validity-dated churn flag runs, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH inst AS (SELECT CAST(t AS TIMESTAMP) AS as_of FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) g(t)),
seen AS (SELECT i.as_of, a.* FROM inst i JOIN appointment a
         ON a.loaded_at <= i.as_of AND a.appt_date >= i.as_of - INTERVAL 36 MONTH AND a.mrn IS NOT NULL
         AND a.appt_status IN ('Completed', 'Scheduled')),
states AS (
  SELECT as_of, mrn, count(csn) FILTER (WHERE appt_status = 'Completed') AS total_visits,
         count(*) FILTER (WHERE appt_status = 'Completed' AND appt_group = 'New') > 0
           AND count(*) FILTER (WHERE appt_status = 'Completed' AND appt_group = 'Follow-Up') = 0 AS is_new,
         coalesce(max(appt_date) FILTER (WHERE appt_status = 'Completed') < as_of - INTERVAL 12 MONTH, true) AS quiet_12,
         coalesce(max(appt_date) FILTER (WHERE appt_status = 'Completed') < as_of - INTERVAL 24 MONTH, true) AS quiet_24,
         count(*) FILTER (WHERE appt_status = 'Scheduled') > 0 AS booked
  FROM seen GROUP BY as_of, mrn HAVING count(*) FILTER (WHERE appt_status = 'Completed') > 0),
flags AS (SELECT mrn, as_of, CASE WHEN quiet_12 AND NOT booked THEN 'TRUE' ELSE 'FALSE' END AS churn_12,
                 CASE WHEN quiet_24 AND NOT booked THEN 'TRUE' ELSE 'FALSE' END AS churn_24 FROM states),
marked AS (SELECT *, CASE WHEN lag(as_of) OVER w IS NULL OR lag(as_of) OVER w <> as_of - INTERVAL 1 MONTH
                           OR lag(churn_12) OVER w <> churn_12 OR lag(churn_24) OVER w <> churn_24 THEN 1 ELSE 0 END AS start
           FROM flags WINDOW w AS (PARTITION BY mrn ORDER BY as_of)),
runs AS (SELECT *, sum(start) OVER (PARTITION BY mrn ORDER BY as_of ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT mrn, churn_12, churn_24, min(as_of) AS valid_from,
       CASE WHEN max(as_of) < TIMESTAMP '2026-03-01' THEN max(as_of) + INTERVAL 1 MONTH END AS valid_to
FROM runs GROUP BY mrn, run, churn_12, churn_24
