WITH r AS (
    SELECT DISTINCT municipality_id FROM code_changes WHERE new_municipality_id IS NULL
), c AS (
    SELECT municipality_id, COUNT(*) AS n FROM payments
    WHERE municipality_id IN (SELECT municipality_id FROM r) GROUP BY municipality_id
)
SELECT r.municipality_id,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS referencing_payments,
       CASE WHEN m.municipality_id IS NULL THEN 'absent'
            WHEN COALESCE(c.n, 0) > 0 THEN 'refused'
            ELSE 'deleted' END AS outcome
FROM r
LEFT JOIN c ON c.municipality_id = r.municipality_id
LEFT JOIN municipalities m ON m.municipality_id = r.municipality_id
