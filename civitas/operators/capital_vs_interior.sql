SELECT CASE WHEN m.municipality_name = '{city}' THEN 'capital' ELSE 'interior' END AS location,
       CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(COUNT(DISTINCT p.person_id) AS BIGINT) AS beneficiaries
FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
WHERE m.state = '{state}'
  AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY 1
