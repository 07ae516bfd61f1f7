-- Monthly churn per center of the latest visit, at midnight on the first of each month from 2024-01 to
-- 2026-03, over the appointment rows loaded by each instant, for DuckDB over the source tables.
WITH inst AS (
    SELECT CAST(t AS TIMESTAMP) AS as_of
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) g(t)
),
seen AS (
    SELECT i.as_of, a.*
    FROM inst i JOIN appointment a
      ON a.loaded_at <= i.as_of AND a.appt_date >= i.as_of - INTERVAL 36 MONTH AND a.mrn IS NOT NULL
     AND a.appt_status IN ('Completed', 'Scheduled')
),
states AS (
    SELECT as_of, mrn,
        first(center_name ORDER BY appt_date DESC, csn DESC NULLS LAST, age NULLS LAST, fin_class_name NULLS LAST,
              center_name NULLS LAST, visit_prov_id NULLS LAST, visit_provider_name NULLS LAST,
              visit_provider_type NULLS LAST) FILTER (WHERE appt_status = 'Completed') AS center_name,
        count(*) FILTER (WHERE appt_status = 'Completed' AND appt_group = 'New') > 0
          AND count(*) FILTER (WHERE appt_status = 'Completed' AND appt_group = 'Follow-Up') = 0 AS is_new,
        coalesce(max(appt_date) FILTER (WHERE appt_status = 'Completed') < as_of - INTERVAL 12 MONTH, true)
          AND count(*) FILTER (WHERE appt_status = 'Scheduled') = 0 AS churned_12,
        coalesce(max(appt_date) FILTER (WHERE appt_status = 'Completed') < as_of - INTERVAL 24 MONTH, true)
          AND count(*) FILTER (WHERE appt_status = 'Scheduled') = 0 AS churned_24
    FROM seen GROUP BY as_of, mrn
    HAVING count(*) FILTER (WHERE appt_status = 'Completed') > 0
)
SELECT as_of, center_name, CAST(count(*) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_patients,
       CAST(count(*) FILTER (WHERE churned_12) AS BIGINT) AS churned_12,
       CAST(count(*) FILTER (WHERE churned_24) AS BIGINT) AS churned_24,
       count(*) FILTER (WHERE churned_12) / count(*) AS churn_rate_12
FROM states GROUP BY as_of, center_name
