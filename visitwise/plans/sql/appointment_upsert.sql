-- Appointment table after merging the change feed, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY csn ORDER BY change_id DESC) AS rn FROM appointment_updates) WHERE rn = 1)
SELECT mrn, csn, fin_class_name, appt_group, appt_status, appt_date, age, department_name, dept_specialty_name, center_name,
       visit_prov_id, visit_provider_name, visit_provider_type, loaded_at
FROM appointment WHERE csn IS NULL OR csn NOT IN (SELECT csn FROM latest)
UNION ALL
SELECT mrn, csn, fin_class_name, appt_group, appt_status, appt_date, age, department_name, dept_specialty_name, center_name,
       visit_prov_id, visit_provider_name, visit_provider_type, changed_at AS loaded_at
FROM latest WHERE change_op <> 'DELETE'
