-- Monthly first-visit cohort retention, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00'),
m AS (SELECT DISTINCT mrn, CAST(date_trunc('month', appt_date) AS DATE) AS vm FROM done WHERE mrn IS NOT NULL),
c AS (SELECT mrn, min(vm) AS cohort_month FROM m GROUP BY mrn),
cells AS (SELECT c.cohort_month, CAST((year(m.vm) - year(c.cohort_month)) * 12 + month(m.vm) - month(c.cohort_month) AS INTEGER) AS month_offset,
                 CAST(count(DISTINCT m.mrn) AS BIGINT) AS patients
          FROM m JOIN c USING (mrn) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM c GROUP BY 1)
SELECT cells.cohort_month, month_offset, patients, cohort_size FROM cells JOIN sizes USING (cohort_month)
