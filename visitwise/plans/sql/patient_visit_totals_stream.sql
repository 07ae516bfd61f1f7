-- Completed visit totals per patient over the whole history, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT mrn, CAST(count(csn) AS BIGINT) AS completed_visits, min(appt_date) AS first_visit, max(appt_date) AS last_visit
FROM appointment WHERE appt_status = 'Completed' AND mrn IS NOT NULL GROUP BY mrn
