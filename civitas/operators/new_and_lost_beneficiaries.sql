WITH t AS (
    SELECT DISTINCT p.municipality_id, p.person_id, p.reference_month
    FROM payments p
    WHERE p.municipality_id IN (SELECT municipality_id FROM municipalities)
      AND p.reference_month < DATE '2025-01-01'
), firsts AS (
    SELECT municipality_id, person_id, MIN(reference_month) AS f FROM t GROUP BY municipality_id, person_id
), cur AS (
    SELECT t.municipality_id, t.reference_month AS month,
           COUNT(*) AS b, COUNT(*) FILTER (WHERE t.reference_month = firsts.f) AS nw
    FROM t JOIN firsts ON firsts.municipality_id = t.municipality_id AND firsts.person_id = t.person_id
    GROUP BY t.municipality_id, t.reference_month
), lost AS (
    SELECT a.municipality_id, CAST(a.reference_month + INTERVAL 1 MONTH AS DATE) AS month, COUNT(*) AS l
    FROM t a
    WHERE NOT EXISTS (
        SELECT 1 FROM t b
        WHERE b.municipality_id = a.municipality_id AND b.person_id = a.person_id
          AND b.reference_month = CAST(a.reference_month + INTERVAL 1 MONTH AS DATE))
    GROUP BY a.municipality_id, CAST(a.reference_month + INTERVAL 1 MONTH AS DATE)
), keys AS (
    SELECT municipality_id, month FROM cur UNION SELECT municipality_id, month FROM lost
)
SELECT k.municipality_id,
       k.month,
       CAST(COALESCE(cur.b, 0) AS BIGINT) AS beneficiaries,
       CAST(COALESCE(cur.nw, 0) AS BIGINT) AS new_beneficiaries,
       CAST(COALESCE(lost.l, 0) AS BIGINT) AS lost_beneficiaries
FROM keys k
LEFT JOIN cur ON cur.municipality_id = k.municipality_id AND cur.month = k.month
LEFT JOIN lost ON lost.municipality_id = k.municipality_id AND lost.month = k.month
WHERE k.month >= DATE '2024-01-01' AND k.month < DATE '2025-01-01'
