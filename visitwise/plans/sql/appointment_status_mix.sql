-- Status mix per specialty, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT dept_specialty_name, appt_status, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dept_specialty_name) AS share
FROM appointment GROUP BY dept_specialty_name, appt_status
