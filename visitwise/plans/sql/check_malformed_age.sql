-- Unreadable age texts, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT age, CAST(count(*) AS BIGINT) AS row_count FROM appointment
WHERE age IS NOT NULL AND NOT regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY age
