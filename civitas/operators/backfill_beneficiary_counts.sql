WITH c AS (
    SELECT municipality_id, COUNT(DISTINCT person_id) AS n FROM payments GROUP BY municipality_id
)
SELECT m.municipality_id, m.municipality_name, m.state, CAST(COALESCE(c.n, 0) AS BIGINT) AS beneficiary_count
FROM municipalities m LEFT JOIN c ON c.municipality_id = m.municipality_id
