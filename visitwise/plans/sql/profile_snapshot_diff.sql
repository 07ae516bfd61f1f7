-- Visit-total changes between two instants, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH a AS (SELECT v.mrn, count(v.csn) AS tv,
           CASE WHEN max(v.appt_date) < TIMESTAMP '2025-02-01 00:00:00' AND NOT EXISTS (SELECT 1 FROM appointment s WHERE s.mrn = v.mrn
               AND s.appt_status = 'Scheduled' AND s.appt_date >= TIMESTAMP '2023-02-01 00:00:00' AND s.loaded_at <= TIMESTAMP '2026-02-01 00:00:00') THEN 'TRUE' ELSE 'FALSE' END AS c12,
           CASE WHEN max(v.appt_date) < TIMESTAMP '2024-02-01 00:00:00' AND NOT EXISTS (SELECT 1 FROM appointment s WHERE s.mrn = v.mrn
               AND s.appt_status = 'Scheduled' AND s.appt_date >= TIMESTAMP '2023-02-01 00:00:00' AND s.loaded_at <= TIMESTAMP '2026-02-01 00:00:00') THEN 'TRUE' ELSE 'FALSE' END AS c24
    FROM appointment v WHERE v.appt_status = 'Completed' AND v.appt_date >= TIMESTAMP '2023-02-01 00:00:00' AND v.loaded_at <= TIMESTAMP '2026-02-01 00:00:00' AND v.mrn IS NOT NULL
    GROUP BY v.mrn),
b AS (SELECT v.mrn, count(v.csn) AS tv,
           CASE WHEN max(v.appt_date) < TIMESTAMP '2025-03-15 12:00:00' AND NOT EXISTS (SELECT 1 FROM appointment s WHERE s.mrn = v.mrn
               AND s.appt_status = 'Scheduled' AND s.appt_date >= TIMESTAMP '2023-03-01 00:00:00' AND s.loaded_at <= TIMESTAMP '2026-03-15 12:00:00') THEN 'TRUE' ELSE 'FALSE' END AS c12,
           CASE WHEN max(v.appt_date) < TIMESTAMP '2024-03-15 12:00:00' AND NOT EXISTS (SELECT 1 FROM appointment s WHERE s.mrn = v.mrn
               AND s.appt_status = 'Scheduled' AND s.appt_date >= TIMESTAMP '2023-03-01 00:00:00' AND s.loaded_at <= TIMESTAMP '2026-03-15 12:00:00') THEN 'TRUE' ELSE 'FALSE' END AS c24
    FROM appointment v WHERE v.appt_status = 'Completed' AND v.appt_date >= TIMESTAMP '2023-03-01 00:00:00' AND v.loaded_at <= TIMESTAMP '2026-03-15 12:00:00' AND v.mrn IS NOT NULL
    GROUP BY v.mrn)
SELECT coalesce(a.mrn, b.mrn) AS mrn,
       CASE WHEN b.mrn IS NULL THEN 'left' WHEN a.mrn IS NULL THEN 'entered' ELSE 'changed' END AS change,
       CAST(a.tv AS BIGINT) AS total_visits_a, CAST(b.tv AS BIGINT) AS total_visits_b, a.c12 AS churn_12_a, b.c12 AS churn_12_b,
       a.c24 AS churn_24_a, b.c24 AS churn_24_b
FROM a FULL OUTER JOIN b ON a.mrn = b.mrn
WHERE a.mrn IS NULL OR b.mrn IS NULL OR a.tv <> b.tv OR a.c12 <> b.c12 OR a.c24 <> b.c24
