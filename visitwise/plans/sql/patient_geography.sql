-- Patient dimension with ZIP geography, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT p.patient_mrn, p.pat_id, p.patient_name, p.patient_zip_code, p.patient_city AS city, p.patient_state AS state,
       z.county, z.latitude, z.longitude, z.irs_estimated_population
FROM dim_patient p LEFT JOIN population_zipcode_irs z ON p.patient_zip_code = z.zip
