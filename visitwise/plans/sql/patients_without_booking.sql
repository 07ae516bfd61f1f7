-- Patients seen without a booking, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00'),
sched AS (SELECT * FROM appointment WHERE appt_status = 'Scheduled' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
SELECT mrn, max(appt_date) AS last_visit,
       CAST((year(TIMESTAMP '2026-03-15 12:00:00') - year(max(appt_date))) * 12 + month(TIMESTAMP '2026-03-15 12:00:00') - month(max(appt_date)) AS INTEGER) AS months_since_last_visit,
       CAST(count(csn) AS BIGINT) AS total_visits
FROM done WHERE mrn IS NOT NULL AND mrn NOT IN (SELECT mrn FROM sched WHERE mrn IS NOT NULL) GROUP BY mrn
