-- Patient ZIP codes missing from the ZIP table, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT patient_zip_code, CAST(count(*) AS BIGINT) AS patient_rows FROM dim_patient
WHERE patient_zip_code IS NOT NULL AND patient_zip_code NOT IN (SELECT zip FROM population_zipcode_irs WHERE zip IS NOT NULL)
GROUP BY patient_zip_code
