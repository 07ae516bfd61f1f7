-- Problems of the change feed, for DuckDB over the source tables; reporting instant 2026-03-15 12:00:00.
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM appointment_updates)
SELECT change_id, 'insert_existing' AS problem, csn FROM ch WHERE change_op = 'INSERT' AND csn IN (SELECT csn FROM appointment WHERE csn IS NOT NULL)
UNION ALL
SELECT change_id, 'unknown_target', csn FROM ch c WHERE change_op IN ('UPDATE', 'DELETE')
   AND csn NOT IN (SELECT csn FROM appointment WHERE csn IS NOT NULL)
   AND NOT EXISTS (SELECT 1 FROM ch i WHERE i.csn = c.csn AND i.change_op = 'INSERT' AND i.change_id < c.change_id)
UNION ALL
SELECT change_id, 'after_delete', csn FROM ch c WHERE change_op IN ('UPDATE', 'DELETE')
   AND EXISTS (SELECT 1 FROM ch d WHERE d.csn = c.csn AND d.change_op = 'DELETE' AND d.change_id < c.change_id)
UNION ALL
SELECT change_id, 'missing_image', csn FROM ch WHERE change_op IN ('INSERT', 'UPDATE') AND (mrn IS NULL OR appt_status IS NULL OR appt_date IS NULL)
