WITH g AS (
    SELECT m.municipality_name, m.state, CAST(SUM(p.amount) * 100 AS HUGEINT) AS cents, CAST(COUNT(*) AS HUGEINT) AS n
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY m.municipality_name, m.state
), lists AS (
    SELECT 'focus' AS category, * FROM g WHERE state IN ('BA', 'PI', 'MA', 'PA', 'SE')
    UNION ALL
    SELECT 'national' AS category, * FROM g
), ranked AS (
    SELECT a.category, a.municipality_name, a.state, a.cents, a.n,
           1 + COUNT(b.n) FILTER (WHERE b.cents * a.n > a.cents * b.n) AS rnk,
           1 + COUNT(b.n) FILTER (WHERE b.cents * a.n > a.cents * b.n
                                   OR (b.cents * a.n = a.cents * b.n
                                       AND (b.state < a.state OR (b.state = a.state AND b.municipality_name < a.municipality_name))))
               AS pos
    FROM lists a JOIN lists b ON b.category = a.category
    GROUP BY a.category, a.municipality_name, a.state, a.cents, a.n
)
SELECT category, CAST(rnk AS INTEGER) AS rank, municipality_name, state, CAST(cents AS DOUBLE) / 100 / CAST(n AS DOUBLE) AS mean_amount
FROM ranked
WHERE pos <= 10
ORDER BY rank, category, state, municipality_name
