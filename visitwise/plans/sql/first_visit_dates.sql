-- First completed visit per counted patient, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
SELECT mrn, min(appt_date) AS min_appt_date FROM done WHERE mrn IS NOT NULL GROUP BY mrn HAVING count(csn) > 0
