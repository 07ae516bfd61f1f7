-- Repeated encounter ids, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT csn, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (mrn, csn, fin_class_name, appt_group, appt_status, appt_date, age, department_name, dept_specialty_name,
                            center_name, visit_prov_id, visit_provider_name, visit_provider_type, loaded_at)) AS BIGINT) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(appt_status))), []) AS statuses
FROM appointment WHERE csn IS NOT NULL GROUP BY csn HAVING count(*) > 1
