-- Completed visits numbered newest first, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT mrn, csn AS pat_enc_csn_id, fin_class_name, appt_group, appt_status, appt_date, age, department_name,
       dept_specialty_name, center_name, visit_prov_id, visit_provider_name, visit_provider_type,
       CAST(row_number() OVER (PARTITION BY mrn ORDER BY appt_date DESC, csn DESC NULLS LAST, age NULLS LAST, fin_class_name NULLS LAST, appt_group NULLS LAST, center_name NULLS LAST, visit_prov_id NULLS LAST, visit_provider_name NULLS LAST, visit_provider_type NULLS LAST, dept_specialty_name NULLS LAST, department_name NULLS LAST) AS BIGINT) AS rn
FROM (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
