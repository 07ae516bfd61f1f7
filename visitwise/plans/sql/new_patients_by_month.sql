-- Patients and new patients per first-visit month, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00'),
t AS (SELECT mrn, min(appt_date) AS first,
             count(*) FILTER (WHERE appt_group = 'New') > 0 AND count(*) FILTER (WHERE appt_group = 'Follow-Up') = 0 AS is_new
      FROM done WHERE mrn IS NOT NULL GROUP BY mrn)
SELECT CAST(date_trunc('month', first) AS DATE) AS first_month, CAST(count(*) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_patients
FROM t GROUP BY 1
