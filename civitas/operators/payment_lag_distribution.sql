SELECT m.state,
       CAST((year(p.competence_month) * 12 + month(p.competence_month))
            - (year(p.reference_month) * 12 + month(p.reference_month)) AS INTEGER) AS lag_months,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount
FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
GROUP BY 1, 2
