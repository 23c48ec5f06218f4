SELECT m.municipality_name,
       m.state,
       CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(COUNT(DISTINCT p.person_id) AS BIGINT) AS beneficiaries,
       CAST(SUM(p.amount) AS DOUBLE) / COUNT(*) AS mean_amount,
       MIN(p.reference_month) AS first_month,
       MAX(p.reference_month) AS last_month
FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
WHERE p.municipality_id = {code}
  AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY m.municipality_id, m.municipality_name, m.state
