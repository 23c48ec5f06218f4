WITH r AS (
    SELECT person_id, municipality_id,
           ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY competence_month, reference_month, municipality_id) AS rn
    FROM payments
), c AS (
    SELECT municipality_id, COUNT(*) AS n FROM r WHERE rn = 1 GROUP BY municipality_id
)
SELECT m.municipality_id, m.municipality_name, m.state, CAST(COALESCE(c.n, 0) AS BIGINT) AS beneficiary_count
FROM municipalities m LEFT JOIN c ON c.municipality_id = m.municipality_id
