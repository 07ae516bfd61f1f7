-- Load lag of completed visits, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH r AS (SELECT floor(date_diff('microsecond', appt_date, loaded_at) / 86400000000.0) AS lag FROM appointment
           WHERE appt_status = 'Completed' AND appt_date IS NOT NULL),
b AS (SELECT CASE WHEN lag < 0 THEN '<0' WHEN lag = 0 THEN '0' WHEN lag < 7 THEN '1-6' WHEN lag < 30 THEN '7-29'
                  WHEN lag < 90 THEN '30-89' ELSE '90+' END AS lag_bucket FROM r)
SELECT lag_bucket, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY lag_bucket
