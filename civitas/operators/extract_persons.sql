WITH good AS ({good_rows}), r AS (
    SELECT CAST(person_id AS BIGINT) AS person_id, person_name, tax_id,
           ROW_NUMBER() OVER (PARTITION BY CAST(person_id AS BIGINT) ORDER BY person_name, tax_id NULLS FIRST) AS rn
    FROM good WHERE person_id IS NOT NULL AND person_id <> ''
)
SELECT person_id, person_name, tax_id FROM r WHERE rn = 1
