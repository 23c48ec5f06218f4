SELECT m.municipality_name,
       CAST((SELECT COUNT(DISTINCT p.person_id) FROM payments p WHERE p.municipality_id = m.municipality_id) AS BIGINT)
           AS beneficiary_count
FROM municipalities m
WHERE m.municipality_id = {code}
