-- Monthly headline counts as the report then saw them, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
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
  FROM seen GROUP BY as_of, mrn HAVING count(*) FILTER (WHERE appt_status = 'Completed') > 0)
SELECT as_of, CAST(count(*) AS BIGINT) AS patients, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_patients,
       CAST(count(*) FILTER (WHERE quiet_12 AND NOT booked) AS BIGINT) AS churned_12,
       CAST(count(*) FILTER (WHERE quiet_24 AND NOT booked) AS BIGINT) AS churned_24,
       CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS with_booking
FROM states GROUP BY as_of
