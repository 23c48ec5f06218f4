SELECT 'municipalities' AS table_name, CAST(municipality_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM municipalities GROUP BY municipality_id HAVING municipality_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'persons', CAST(person_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM persons GROUP BY person_id HAVING person_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'payments', CAST(payment_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM payments GROUP BY payment_id HAVING payment_id IS NULL OR COUNT(*) > 1
