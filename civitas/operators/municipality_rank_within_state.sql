WITH per_code AS (
    SELECT p.municipality_id, COUNT(DISTINCT p.person_id) AS b, SUM(p.amount) AS total
    FROM payments p
    WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY p.municipality_id
)
SELECT m.state, c.municipality_id, m.municipality_name,
       CAST(c.b AS BIGINT) AS beneficiaries,
       CAST(c.total AS DECIMAL(20,2)) AS total_amount,
       CAST(RANK() OVER (PARTITION BY m.state ORDER BY c.b DESC) AS INTEGER) AS rank,
       CAST(c.total AS DOUBLE) * 100 / CAST(SUM(c.total) OVER (PARTITION BY m.state) AS DOUBLE) AS spending_share_pct
FROM per_code c JOIN municipalities m ON m.municipality_id = c.municipality_id
