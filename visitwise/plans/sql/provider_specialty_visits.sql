-- Visits per patient, provider and specialty, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
SELECT mrn, visit_prov_id, dept_specialty_name, CAST(count(csn) AS BIGINT) AS visit_count, min(appt_date) AS min_appt_date
    FROM done WHERE mrn IN (SELECT mrn FROM done GROUP BY mrn HAVING count(csn) > 0)
    GROUP BY mrn, visit_prov_id, dept_specialty_name
