WITH per_code AS (
    SELECT municipality_id, SUM(amount) AS total, COUNT(DISTINCT person_id) AS b
    FROM payments GROUP BY municipality_id
)
SELECT m.municipality_name, m.state, CAST(total AS DECIMAL(20,2)) AS total_amount, CAST(b AS BIGINT) AS beneficiaries
FROM per_code JOIN municipalities m ON m.municipality_id = per_code.municipality_id
WHERE total > 50000000.00
ORDER BY total DESC
