WITH per_person AS (
    SELECT p.municipality_id, p.person_id, COUNT(DISTINCT p.reference_month) AS m
    FROM payments p
    WHERE p.municipality_id IN (SELECT municipality_id FROM municipalities)
      AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY p.municipality_id, p.person_id
), t AS (
    SELECT municipality_id,
           CAST(COUNT(*) AS HUGEINT) AS total,
           CAST(COUNT(*) FILTER (WHERE m = 6) AS HUGEINT) AS cont
    FROM per_person GROUP BY municipality_id
)
SELECT municipality_id,
       CAST(total AS BIGINT) AS total_beneficiaries,
       CAST(cont AS BIGINT) AS continuous_beneficiaries,
       CAST(((2 * cont * 100 * 100 + total) // (2 * total)) / 100 AS DECIMAL(20,2)) AS continuous_pct
FROM t
