WITH good AS ({good_rows})
SELECT CAST(strptime(competence_month, '%Y-%m-%d') AS DATE) AS competence_month,
       CAST(strptime(reference_month, '%Y-%m-%d') AS DATE) AS reference_month,
       CAST(municipality_id AS INTEGER) AS municipality_id,
       CAST(person_id AS BIGINT) AS person_id,
       CAST(replace(amount, ',', '.') AS DECIMAL(10,2)) AS amount
FROM good
WHERE person_id IS NOT NULL AND person_id <> ''
