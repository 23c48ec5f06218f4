SELECT competence_month, reference_month, municipality_id, person_id, amount,
       CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(amount * (COUNT(*) - 1) AS DECIMAL(20,2)) AS excess_amount,
       MIN(payment_id) AS first_payment_id
FROM payments
GROUP BY competence_month, reference_month, municipality_id, person_id, amount
HAVING COUNT(*) > 1
