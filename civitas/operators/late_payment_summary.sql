SELECT m.state,
       p.competence_month,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(*) FILTER (WHERE p.reference_month < p.competence_month) AS BIGINT) AS late_payments,
       CAST(COUNT(*) FILTER (WHERE p.reference_month >= DATE '2023-01-01' AND p.reference_month < DATE '2024-01-01')
            AS BIGINT) AS retroactive_payments,
       CAST(COALESCE(SUM(p.amount) FILTER (WHERE p.reference_month < p.competence_month), 0) AS DECIMAL(20,2)) AS late_amount,
       CAST(COUNT(*) FILTER (WHERE p.reference_month < p.competence_month) AS DOUBLE) * 100 / COUNT(*) AS late_pct
FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
WHERE p.competence_month >= DATE '2024-01-01' AND p.competence_month < DATE '2025-01-01'
GROUP BY m.state, p.competence_month
