-- Appointment patient keys missing from the dimension, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT mrn, CAST(count(*) AS BIGINT) AS appointment_rows, CAST(count(*) FILTER (WHERE appt_status = 'Completed') AS BIGINT) AS completed_rows
FROM appointment WHERE mrn IS NOT NULL AND mrn NOT IN (SELECT patient_mrn FROM dim_patient WHERE patient_mrn IS NOT NULL) GROUP BY mrn
