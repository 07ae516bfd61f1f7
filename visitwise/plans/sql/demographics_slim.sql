-- Latest payer name, gender and language, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00'),
latest AS (SELECT *, CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(age) AS DOUBLE) END AS a FROM (
        SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY appt_date DESC, csn DESC NULLS LAST, age NULLS LAST, fin_class_name NULLS LAST, appt_group NULLS LAST, center_name NULLS LAST, visit_prov_id NULLS LAST, visit_provider_name NULLS LAST, visit_provider_type NULLS LAST, dept_specialty_name NULLS LAST, department_name NULLS LAST) AS rn FROM done
    ) WHERE rn = 1)
SELECT v.mrn, v.fin_class_name, pt.sex_name AS gender, pl.pt_language
FROM latest v LEFT JOIN patient pt ON v.mrn = pt.mrn LEFT JOIN patient_language pl ON v.mrn = pl.pat_mrn_id
