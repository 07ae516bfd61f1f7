-- Age band of every age text, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
SELECT age, CASE WHEN a < 2 THEN '0-2' WHEN a < 18 THEN '2-17' WHEN a < 36 THEN '18-35'
             WHEN a < 51 THEN '36-50' WHEN a < 65 THEN '51-64' WHEN a >= 65 THEN '65+' ELSE 'unknown' END AS age_bucket, CASE WHEN a < 2 THEN '0' WHEN a < 18 THEN '1' WHEN a < 36 THEN '2'
             WHEN a < 51 THEN '3' WHEN a < 65 THEN '4' WHEN a >= 65 THEN '5' ELSE '6' END AS age_bucket_order, row_count FROM (
  SELECT age, CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(age) AS DOUBLE) END AS a, CAST(count(*) AS BIGINT) AS row_count FROM appointment GROUP BY age)
