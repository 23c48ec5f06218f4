SELECT p.payment_id, p.municipality_id, p.person_id, 'person' AS missing
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM persons pe WHERE pe.person_id = p.person_id)
UNION ALL
SELECT p.payment_id, p.municipality_id, p.person_id, 'municipality' AS missing
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.municipality_id = p.municipality_id)
