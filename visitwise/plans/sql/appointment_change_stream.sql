-- Current state of changed encounters, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY csn ORDER BY change_id DESC) AS rn FROM appointment_updates) WHERE rn = 1)
SELECT csn, change_id, changed_at, mrn, appt_status, appt_date, appt_group, fin_class_name, age, department_name, dept_specialty_name,
       center_name, visit_prov_id, visit_provider_name, visit_provider_type
FROM latest WHERE change_op <> 'DELETE'
