-- Completed window visits per panel provider, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00')
SELECT p.prov_id, p.panel_name,
       CAST(count(d.visit_prov_id) AS BIGINT) AS completed_rows, CAST(count(d.csn) AS BIGINT) AS visits,
       CAST(count(DISTINCT d.mrn) AS BIGINT) AS patients
FROM provider_panel p LEFT JOIN done d ON d.visit_prov_id = p.prov_id GROUP BY p.prov_id, p.panel_name
