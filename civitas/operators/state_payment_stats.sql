SELECT m.state,
       MIN(p.amount) AS min_amount,
       MAX(p.amount) AS max_amount,
       CAST(SUM(p.amount) AS DOUBLE) / COUNT(*) AS mean_amount,
       STDDEV_SAMP(CAST(p.amount AS DOUBLE)) AS stddev_amount
FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY m.state
ORDER BY stddev_amount DESC NULLS FIRST, state
