-- Rows, null keys and repeats per source, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT 'appointment' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE csn IS NULL) AS BIGINT) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT csn FROM appointment WHERE csn IS NOT NULL GROUP BY csn HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointment)) AS BIGINT) AS repeated_rows FROM appointment
UNION ALL
SELECT 'appointment_updates' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE change_id IS NULL) AS BIGINT) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT change_id FROM appointment_updates WHERE change_id IS NOT NULL GROUP BY change_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointment_updates)) AS BIGINT) AS repeated_rows FROM appointment_updates
UNION ALL
SELECT 'patient' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE mrn IS NULL) AS BIGINT) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT mrn FROM patient WHERE mrn IS NOT NULL GROUP BY mrn HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS BIGINT) AS repeated_rows FROM patient
UNION ALL
SELECT 'patient_language' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE pat_mrn_id IS NULL) AS BIGINT) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT pat_mrn_id FROM patient_language WHERE pat_mrn_id IS NOT NULL GROUP BY pat_mrn_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_language)) AS BIGINT) AS repeated_rows FROM patient_language
UNION ALL
SELECT 'dim_patient' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_mrn IS NULL) AS BIGINT) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT patient_mrn FROM dim_patient WHERE patient_mrn IS NOT NULL GROUP BY patient_mrn HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_patient)) AS BIGINT) AS repeated_rows FROM dim_patient
UNION ALL
SELECT 'population_zipcode_irs' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE zip IS NULL) AS BIGINT) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT zip FROM population_zipcode_irs WHERE zip IS NOT NULL GROUP BY zip HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM population_zipcode_irs)) AS BIGINT) AS repeated_rows FROM population_zipcode_irs
UNION ALL
SELECT 'provider_panel' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE prov_id IS NULL) AS BIGINT) AS null_key_rows, CAST((SELECT count(*) FROM (SELECT prov_id FROM provider_panel WHERE prov_id IS NOT NULL GROUP BY prov_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM provider_panel)) AS BIGINT) AS repeated_rows FROM provider_panel
