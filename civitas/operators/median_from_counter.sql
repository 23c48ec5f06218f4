WITH c AS (
    SELECT m.state, m.municipality_id, COUNT(DISTINCT p.person_id) AS n
    FROM municipalities m LEFT JOIN payments p ON p.municipality_id = m.municipality_id
    GROUP BY m.state, m.municipality_id
)
SELECT state, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_beneficiaries
FROM c WHERE state NOT IN ('DF')
GROUP BY state
ORDER BY median_beneficiaries DESC, state
