WITH per AS (
    SELECT m.state, p.reference_month AS month, COUNT(DISTINCT p.person_id) AS n
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY m.state, p.reference_month
), months AS (
    SELECT CAST(range AS DATE) AS month FROM range(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH)
), keys AS (
    SELECT DISTINCT per.state, months.month
    FROM per JOIN months
      ON per.month = months.month OR CAST(per.month + INTERVAL 1 MONTH AS DATE) = months.month
)
SELECT k.state,
       k.month,
       CAST(COALESCE(prev.n, 0) AS BIGINT) AS beneficiaries_prev,
       CAST(COALESCE(cur.n, 0) AS BIGINT) AS beneficiaries,
       CAST(COALESCE(cur.n, 0) - COALESCE(prev.n, 0) AS BIGINT) AS change
FROM keys k
LEFT JOIN per cur ON cur.state = k.state AND cur.month = k.month
LEFT JOIN per prev ON prev.state = k.state AND CAST(prev.month + INTERVAL 1 MONTH AS DATE) = k.month
