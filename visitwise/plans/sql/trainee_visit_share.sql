-- Trainee share of completed visits per center, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
SELECT center_name, CAST(count(*) AS BIGINT) AS completed_rows,
       CAST(count(*) FILTER (WHERE visit_provider_type LIKE '%Fellow%' OR visit_provider_type LIKE '%Resident%') AS BIGINT) AS trainee_rows,
       count(*) FILTER (WHERE visit_provider_type LIKE '%Fellow%' OR visit_provider_type LIKE '%Resident%') / count(*) AS trainee_share
FROM done GROUP BY center_name
