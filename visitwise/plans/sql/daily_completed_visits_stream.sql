-- Daily completed visits per center, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT CAST(appt_date AS DATE) AS visit_day, center_name, CAST(count(*) AS BIGINT) AS completed_rows,
       CAST(count(DISTINCT mrn) AS BIGINT) AS patients
FROM appointment WHERE appt_status = 'Completed' AND appt_date IS NOT NULL GROUP BY 1, 2
