SELECT payment_id, person_id, municipality_id, competence_month, reference_month, amount,
       strftime(reference_month, '%m-%Y') AS reference_label
FROM payments
WHERE competence_month >= DATE '2024-01-01' AND competence_month < DATE '2025-01-01'
  AND reference_month >= DATE '2023-01-01' AND reference_month < DATE '2024-01-01'
