-- Top providers by distinct patients, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH done AS (SELECT * FROM appointment WHERE appt_status = 'Completed' AND appt_date >= TIMESTAMP '2023-03-01 00:00:00'),
p AS (SELECT visit_prov_id, CAST(count(DISTINCT mrn) AS BIGINT) AS patients, CAST(count(csn) AS BIGINT) AS visits
      FROM done WHERE mrn IS NOT NULL AND visit_prov_id IS NOT NULL GROUP BY visit_prov_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY patients DESC, visits DESC, visit_prov_id) AS INTEGER) AS rank, visit_prov_id, patients, visits FROM p
) WHERE rank <= 20
