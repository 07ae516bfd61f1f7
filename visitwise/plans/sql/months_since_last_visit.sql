-- Patients by months since last visit, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00'),
l AS (SELECT mrn, max(appt_date) AS last FROM done WHERE mrn IS NOT NULL GROUP BY mrn)
SELECT CAST((year(TIMESTAMP '2026-03-15 12:00:00') - year(last)) * 12 + month(TIMESTAMP '2026-03-15 12:00:00') - month(last) AS INTEGER) AS months, CAST(count(*) AS BIGINT) AS patients
FROM l GROUP BY 1
