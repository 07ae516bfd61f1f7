-- Unaccepted appointment statuses, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT appt_status AS value, CAST(count(*) AS BIGINT) AS row_count FROM appointment
WHERE appt_status IS NOT NULL AND appt_status NOT IN ('Completed', 'Scheduled', 'Canceled', 'No Show', 'Left Without Being Seen', 'Arrived')
GROUP BY appt_status
