WITH y AS (
    SELECT * FROM payments
    WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01'
), stats AS (
    SELECT municipality_id, SUM(amount) AS s, COUNT(*) AS n FROM y GROUP BY municipality_id
)
SELECT pe.person_name, m.municipality_name, m.state, y.amount, CAST(stats.s AS DOUBLE) / stats.n AS municipality_mean
FROM y
JOIN stats ON stats.municipality_id = y.municipality_id
JOIN municipalities m ON m.municipality_id = y.municipality_id
JOIN persons pe ON pe.person_id = y.person_id
WHERE CAST(y.amount * 100 AS HUGEINT) * stats.n > 2 * CAST(stats.s * 100 AS HUGEINT)
ORDER BY y.amount DESC
