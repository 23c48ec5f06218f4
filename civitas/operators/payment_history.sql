SELECT pe.person_name,
       p.amount,
       year(p.reference_month) = 2024 AS in_year,
       strftime(p.reference_month, '%m-%Y') AS reference_label,
       (year(p.reference_month) = 2023 AND year(p.competence_month) = 2024) AS is_retroactive,
       CASE WHEN year(p.reference_month) = 2023 AND year(p.competence_month) = 2024
            THEN strftime(p.reference_month, '%m-%Y') END AS retroactive_label
FROM payments p
JOIN persons pe ON pe.person_id = p.person_id
JOIN municipalities m ON m.municipality_id = p.municipality_id
WHERE p.person_id = {person} AND p.municipality_id = {code}
ORDER BY p.reference_month
