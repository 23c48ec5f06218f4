WITH good AS ({good_rows}), keyed AS (
    SELECT CAST(person_id AS BIGINT) AS person_id, person_name, tax_id
    FROM good WHERE person_id IS NOT NULL AND person_id <> ''
), pairs AS (
    SELECT person_id, person_name, tax_id, COUNT(*) AS n,
           ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY person_name, tax_id NULLS FIRST) AS rn
    FROM keyed GROUP BY person_id, person_name, tax_id
), agg AS (
    SELECT person_id, COUNT(*) AS variants, SUM(n) AS rows_seen FROM pairs GROUP BY person_id HAVING COUNT(*) >= 2
)
SELECT a.person_id, CAST(a.variants AS BIGINT) AS variants, CAST(a.rows_seen AS BIGINT) AS rows,
       p.person_name AS chosen_name, p.tax_id AS chosen_tax_id
FROM agg a JOIN pairs p ON p.person_id = a.person_id AND p.rn = 1
