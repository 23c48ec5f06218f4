SELECT person_id,
       CAST(COUNT(DISTINCT municipality_id) AS BIGINT) AS municipalities,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount,
       MIN(reference_month) AS first_month,
       MAX(reference_month) AS last_month
FROM payments
WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01'
GROUP BY person_id
HAVING COUNT(DISTINCT municipality_id) >= 2
