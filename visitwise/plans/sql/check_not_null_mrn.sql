-- The null-mrn group of the visit totals, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
SELECT CAST(count(*) AS BIGINT) AS completed_rows, CAST(count(csn) AS BIGINT) AS total_visits FROM done WHERE mrn IS NULL
HAVING count(*) > 0
