-- Repeated lookup keys, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT 'dim_patient' AS table_name, patient_mrn AS key_value, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (patient_mrn, pat_id, patient_name, patient_sex, ethnic_group, race, language, patient_zip_code, patient_city, patient_state)) AS BIGINT) AS distinct_rows
FROM dim_patient WHERE patient_mrn IS NOT NULL GROUP BY patient_mrn HAVING count(*) > 1
UNION ALL
SELECT 'patient', mrn, count(*), count(DISTINCT (mrn, sex_name, race_1, race_2)) FROM patient WHERE mrn IS NOT NULL GROUP BY mrn HAVING count(*) > 1
UNION ALL
SELECT 'patient_language', pat_mrn_id, count(*), count(DISTINCT (pat_mrn_id, pt_language)) FROM patient_language WHERE pat_mrn_id IS NOT NULL GROUP BY pat_mrn_id HAVING count(*) > 1
UNION ALL
SELECT 'population_zipcode_irs', zip, count(*), count(DISTINCT (zip, county, latitude, longitude, irs_estimated_population)) FROM population_zipcode_irs WHERE zip IS NOT NULL GROUP BY zip HAVING count(*) > 1
