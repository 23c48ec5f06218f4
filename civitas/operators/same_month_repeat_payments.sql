SELECT person_id,
       reference_month,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(DISTINCT municipality_id) AS BIGINT) AS municipalities,
       CAST(COUNT(DISTINCT competence_month) AS BIGINT) AS competence_months,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM payments
GROUP BY person_id, reference_month
HAVING COUNT(*) > 1
