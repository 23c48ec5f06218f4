WITH r AS (
    SELECT municipality_id, new_municipality_id FROM code_changes WHERE new_municipality_id IS NOT NULL
), shared AS (
    SELECT new_municipality_id, COUNT(*) AS n FROM r GROUP BY new_municipality_id
), judged AS (
    SELECT r.municipality_id, r.new_municipality_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.municipality_id = r.municipality_id) THEN 'absent'
                WHEN EXISTS (SELECT 1 FROM municipalities m WHERE m.municipality_id = r.new_municipality_id)
                     OR s.n > 1 THEN 'refused'
                ELSE 'applied' END AS outcome
    FROM r JOIN shared s ON s.new_municipality_id = r.new_municipality_id
), moved AS (
    SELECT municipality_id, COUNT(*) AS n FROM payments GROUP BY municipality_id
)
SELECT j.municipality_id, j.new_municipality_id, j.outcome,
       CAST(CASE WHEN j.outcome = 'applied' THEN COALESCE(mv.n, 0) ELSE 0 END AS BIGINT) AS moved_payments
FROM judged j LEFT JOIN moved mv ON mv.municipality_id = j.municipality_id
