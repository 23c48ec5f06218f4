WITH g AS (
    SELECT m.state, m.municipality_name, COUNT(DISTINCT p.person_id) AS n
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE m.state NOT IN ('DF')
    GROUP BY m.state, m.municipality_name
)
SELECT state, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_beneficiaries
FROM g GROUP BY state
ORDER BY median_beneficiaries DESC, state
