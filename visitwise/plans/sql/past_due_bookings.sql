-- Past-due bookings per center, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT center_name, CAST(count(*) AS BIGINT) AS bookings, CAST(count(DISTINCT mrn) AS BIGINT) AS patients, min(appt_date) AS oldest
FROM appointment WHERE appt_status = 'Scheduled' AND appt_date < TIMESTAMP '2026-03-15 12:00:00' GROUP BY center_name
