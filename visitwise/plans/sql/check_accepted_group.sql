-- Unaccepted appointment groups, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT appt_group AS value, CAST(count(*) AS BIGINT) AS row_count FROM appointment
WHERE appt_group IS NOT NULL AND appt_group NOT IN ('New', 'Follow-Up', 'Procedure', 'Office Visit', 'Telehealth')
GROUP BY appt_group
