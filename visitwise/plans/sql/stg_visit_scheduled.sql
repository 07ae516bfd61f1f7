-- Scheduled visits numbered oldest first, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT mrn, appt_date AS next_scheduled_appt,
       CAST(row_number() OVER (PARTITION BY mrn ORDER BY appt_date) AS BIGINT) AS rn
FROM (SELECT * FROM appointment WHERE appt_status = 'Scheduled' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
