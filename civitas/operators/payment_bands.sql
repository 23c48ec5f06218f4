SELECT CASE WHEN m.state IN ('BA', 'PI', 'MA', 'PA', 'SE') THEN 'focus' ELSE 'other' END AS state_group,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(*) FILTER (WHERE p.amount <= 700.00) AS BIGINT) AS low_payments,
       CAST(COUNT(*) FILTER (WHERE p.amount > 700.00) AS BIGINT) AS high_payments,
       CAST(COUNT(*) FILTER (WHERE p.amount > 700.00) AS DOUBLE) * 100 / COUNT(*) AS high_pct
FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY 1
