SELECT tax_id, CAST(COUNT(DISTINCT person_id) AS BIGINT) AS persons
FROM persons
WHERE tax_id IS NOT NULL AND tax_id <> ''
GROUP BY tax_id
HAVING COUNT(DISTINCT person_id) >= 2
