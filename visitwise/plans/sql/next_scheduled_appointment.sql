-- Earliest and upcoming booking per patient, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH sched AS (SELECT * FROM appointment WHERE appt_status = 'Scheduled' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
SELECT mrn, min(appt_date) AS next_scheduled_appt, min(appt_date) FILTER (WHERE appt_date >= TIMESTAMP '2026-03-15 12:00:00') AS upcoming_appt,
       CAST(count(*) AS BIGINT) AS scheduled_rows
FROM sched WHERE mrn IS NOT NULL GROUP BY mrn
