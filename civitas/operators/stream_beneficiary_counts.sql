SELECT p.municipality_id, CAST(COUNT(DISTINCT p.person_id) AS BIGINT) AS beneficiary_count
FROM payments p
WHERE p.municipality_id IN (SELECT municipality_id FROM municipalities)
GROUP BY p.municipality_id
