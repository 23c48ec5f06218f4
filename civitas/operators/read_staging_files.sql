SELECT NULLIF(competence_month, '') AS competence_month,
       NULLIF(reference_month, '') AS reference_month,
       NULLIF(state, '') AS state,
       NULLIF(municipality_id, '') AS municipality_id,
       NULLIF(municipality_name, '') AS municipality_name,
       NULLIF(tax_id, '') AS tax_id,
       NULLIF(person_id, '') AS person_id,
       NULLIF(person_name, '') AS person_name,
       NULLIF(amount, '') AS amount
FROM payment_rows
