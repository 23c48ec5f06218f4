SELECT p.municipality_id,
       p.reference_month,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(COUNT(DISTINCT p.person_id) AS BIGINT) AS beneficiaries
FROM payments p
WHERE p.municipality_id IN (SELECT municipality_id FROM municipalities)
GROUP BY p.municipality_id, p.reference_month
