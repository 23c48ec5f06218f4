SELECT m.state,
       p.reference_month,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(COUNT(DISTINCT p.person_id) AS BIGINT) AS beneficiaries,
       CAST(COUNT(DISTINCT p.municipality_id) AS BIGINT) AS municipalities
FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
GROUP BY m.state, p.reference_month
