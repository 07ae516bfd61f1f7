-- Upcoming bookings per month and specialty, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT CAST(date_trunc('month', appt_date) AS DATE) AS visit_month, dept_specialty_name,
       CAST(count(*) AS BIGINT) AS bookings, CAST(count(DISTINCT mrn) AS BIGINT) AS patients
FROM appointment WHERE appt_status = 'Scheduled' AND appt_date >= TIMESTAMP '2026-03-15 12:00:00' GROUP BY 1, 2
