SELECT competence_month, reference_month, state, municipality_id, municipality_name, tax_id, person_id, person_name,
       amount, CAST(COUNT(*) AS BIGINT) AS copies
FROM payment_rows
GROUP BY ALL
HAVING COUNT(*) >= 2
