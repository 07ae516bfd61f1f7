-- Payer names outside the payer classes, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT fin_class_name AS value, CAST(count(*) AS BIGINT) AS row_count FROM appointment
WHERE fin_class_name IS NOT NULL AND fin_class_name NOT IN ('Commercial', 'Managed Care', 'Medicaid - California', 'Medicaid Managed Care',
      'Medicare', 'Medicare Managed Care', 'Other Government', 'Workers Compensation', 'Self-Pay')
GROUP BY fin_class_name
