WITH per_person AS (
    SELECT p.person_id, COUNT(DISTINCT p.reference_month) AS m
    FROM payments p
    WHERE p.municipality_id IN (
            SELECT municipality_id FROM municipalities
            WHERE municipality_name = '{city}' AND state = '{state}')
      AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY p.person_id
), t AS (
    SELECT CAST(COUNT(*) AS HUGEINT) AS total, CAST(COUNT(*) FILTER (WHERE m = 6) AS HUGEINT) AS cont
    FROM per_person
)
SELECT CAST(total AS BIGINT) AS total_beneficiaries,
       CAST(cont AS BIGINT) AS continuous_beneficiaries,
       CASE WHEN total > 0 THEN CAST(((2 * cont * 100 * 100 + total) // (2 * total)) / 100 AS DECIMAL(20,2)) END
           AS continuous_pct
FROM t
