WITH totals AS (
    SELECT m.state,
           SUM(p.amount) AS total,
           COUNT(DISTINCT p.person_id) AS persons,
           COUNT(DISTINCT p.municipality_id) AS codes
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY m.state
)
SELECT state,
       CAST(total AS DECIMAL(20,2)) AS total_amount,
       CAST(total AS DOUBLE) * 100 / CAST(SUM(total) OVER () AS DOUBLE) AS share_pct,
       CAST(SUM(total) OVER (ORDER BY total DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) * 100
           / CAST(SUM(total) OVER () AS DOUBLE) AS cumulative_pct,
       CAST(total AS DOUBLE) / persons AS amount_per_beneficiary,
       CAST(total AS DOUBLE) / codes AS amount_per_municipality
FROM totals
ORDER BY share_pct DESC, state
