-- Patients shared by pairs of named specialties, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00'),
s AS (SELECT DISTINCT mrn, dept_specialty_name AS spec FROM done
      WHERE mrn IS NOT NULL AND csn IS NOT NULL AND dept_specialty_name IN ('PEDIATRICS SPECIALTIES', 'NEUROLOGY', 'WOMENS HEALTH SERVICES', 'INTERNAL MEDICINE', 'SURGERY NEUROLOGICAL', 'FAMILY MEDICINE', 'CARDIOLOGY', 'GENERAL PSYCHIATRY', 'ENDO/MET/DIABETES', 'PAIN MANAGEMENT', 'PSYCH/NEUROPSYCHOLOGY', 'PRIMARY CARE', 'INFUSION', 'RHEUMATOLOGY'))
SELECT a.spec AS specialty_a, b.spec AS specialty_b, CAST(count(*) AS BIGINT) AS patients
FROM s a JOIN s b ON a.mrn = b.mrn AND a.spec < b.spec GROUP BY 1, 2
