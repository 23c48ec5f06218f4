WITH c AS (
    SELECT m.state,
           COUNT(DISTINCT CASE WHEN p.reference_month = DATE '2024-01-01' THEN p.person_id END) AS f,
           COUNT(DISTINCT CASE WHEN p.reference_month = DATE '2024-06-01' THEN p.person_id END) AS t
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE p.reference_month IN (DATE '2024-01-01', DATE '2024-06-01')
    GROUP BY m.state
)
SELECT state, CAST(f AS BIGINT) AS beneficiaries_from, CAST(t AS BIGINT) AS beneficiaries_to, CAST(t - f AS BIGINT) AS change
FROM c
ORDER BY change DESC, state
