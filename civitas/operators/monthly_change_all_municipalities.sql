WITH per_code AS (
    SELECT m.state, p.municipality_id, p.reference_month, COUNT(DISTINCT p.person_id) AS b
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
    GROUP BY m.state, p.municipality_id, p.reference_month
), st AS (
    SELECT state, reference_month, SUM(b) AS s, COUNT(*) AS c FROM per_code GROUP BY state, reference_month
), j AS (
    SELECT pc.municipality_id, pc.reference_month,
           CAST(pc.b AS HUGEINT) AS b, CAST(st.s AS HUGEINT) AS s, CAST(st.c AS HUGEINT) AS c
    FROM per_code pc JOIN st ON st.state = pc.state AND st.reference_month = pc.reference_month
), l AS (
    SELECT *,
           COALESCE(LAG(b) OVER w, b) AS pb,
           COALESCE(LAG(s) OVER w, s) AS ps,
           COALESCE(LAG(c) OVER w, c) AS pc
    FROM j
    WINDOW w AS (PARTITION BY municipality_id ORDER BY reference_month)
)
SELECT municipality_id,
       reference_month AS month,
       CAST(b AS BIGINT) AS beneficiaries,
       CAST(s AS DOUBLE) / CAST(c AS DOUBLE) AS state_mean_beneficiaries,
       CAST(sign(b - pb) * ((2 * abs(100 * (b - pb)) * 100 + pb) // (2 * pb)) / 100 AS DECIMAL(20,2)) AS change_pct,
       CAST(sign(s * pc - ps * c) * ((2 * abs(100 * (s * pc - ps * c)) * 100 + c * ps) // (2 * c * ps)) / 100
            AS DECIMAL(20,2)) AS state_change_pct
FROM l
