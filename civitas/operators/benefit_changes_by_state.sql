WITH per_month AS (
    SELECT m.state, p.person_id, p.reference_month, SUM(p.amount) AS a
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE p.reference_month >= DATE '2023-12-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY m.state, p.person_id, p.reference_month
), cmp AS (
    SELECT cur.state, cur.reference_month AS month, cur.a - prev.a AS d
    FROM per_month cur
    JOIN per_month prev
      ON prev.state = cur.state AND prev.person_id = cur.person_id
     AND CAST(prev.reference_month + INTERVAL 1 MONTH AS DATE) = cur.reference_month
    WHERE cur.reference_month >= DATE '2024-01-01'
)
SELECT state, month,
       CAST(COUNT(*) AS BIGINT) AS persons_compared,
       CAST(COUNT(*) FILTER (WHERE d > 0) AS BIGINT) AS increased,
       CAST(COUNT(*) FILTER (WHERE d < 0) AS BIGINT) AS decreased,
       CAST(COUNT(*) FILTER (WHERE d = 0) AS BIGINT) AS unchanged,
       CAST(SUM(d) AS DECIMAL(20,2)) AS net_change
FROM cmp GROUP BY state, month
