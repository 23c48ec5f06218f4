WITH months AS (
    SELECT DISTINCT competence_month FROM payments
), firsts AS (
    SELECT municipality_id, person_id, MIN(competence_month) AS f
    FROM payments
    WHERE municipality_id IN (SELECT municipality_id FROM municipalities)
    GROUP BY municipality_id, person_id
), added AS (
    SELECT municipality_id, f, COUNT(*) AS n FROM firsts GROUP BY municipality_id, f
)
SELECT mo.competence_month,
       m.municipality_id,
       CAST(COALESCE(SUM(a.n), 0) AS BIGINT) AS beneficiary_count
FROM municipalities m
CROSS JOIN months mo
LEFT JOIN added a ON a.municipality_id = m.municipality_id AND a.f <= mo.competence_month
GROUP BY mo.competence_month, m.municipality_id
