WITH paid AS (
    SELECT p.reference_month, p.municipality_id, p.person_id, m.municipality_name
    FROM payments p JOIN municipalities m ON m.municipality_id = p.municipality_id
    WHERE m.state = '{state}'
      AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
), city AS (
    SELECT reference_month, COUNT(DISTINCT person_id) AS b
    FROM paid WHERE municipality_name = '{city}' GROUP BY reference_month
), per_code AS (
    SELECT reference_month, municipality_id, COUNT(DISTINCT person_id) AS n
    FROM paid GROUP BY reference_month, municipality_id
), st AS (
    SELECT reference_month, SUM(n) AS s, COUNT(*) AS c FROM per_code GROUP BY reference_month
), j AS (
    SELECT city.reference_month,
           CAST(b AS HUGEINT) AS b, CAST(s AS HUGEINT) AS s, CAST(c AS HUGEINT) AS c,
           CAST(COALESCE(LAG(b) OVER w, b) AS HUGEINT) AS pb,
           CAST(COALESCE(LAG(s) OVER w, s) AS HUGEINT) AS ps,
           CAST(COALESCE(LAG(c) OVER w, c) AS HUGEINT) AS pc
    FROM city JOIN st ON st.reference_month = city.reference_month
    WINDOW w AS (ORDER BY city.reference_month)
)
SELECT strftime(reference_month, '%Y-%m') AS month,
       CAST(b AS BIGINT) AS city_beneficiaries,
       CAST((2 * s + c) // (2 * c) AS DECIMAL(20,0)) AS state_mean_beneficiaries,
       CAST(sign(b - pb) * ((2 * abs(100 * (b - pb)) * 100 + pb) // (2 * pb)) / 100 AS DECIMAL(20,2)) AS city_change_pct,
       CAST(sign(s * pc - ps * c) * ((2 * abs(100 * (s * pc - ps * c)) * 100 + c * ps) // (2 * c * ps)) / 100
            AS DECIMAL(20,2)) AS state_change_pct
FROM j
ORDER BY reference_month
