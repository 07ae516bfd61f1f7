-- Distinct appointment rows, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT DISTINCT * FROM appointment
