-- Quarantined appointment rows, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT * FROM (
  SELECT *, CASE WHEN mrn IS NULL THEN 'null_mrn' WHEN NOT regexp_full_match(mrn, '[0-9]{10}') THEN 'bad_mrn'
                 WHEN csn IS NULL THEN 'null_csn' WHEN appt_status IS NULL THEN 'null_status'
                 WHEN appt_date IS NULL THEN 'null_date' END AS reason
  FROM appointment) WHERE reason IS NOT NULL
