WITH t AS (
    SELECT person_id, SUM(amount) AS s, COUNT(*) AS n
    FROM payments
    WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01'
    GROUP BY person_id
), r AS (
    SELECT person_id, s, n,
           RANK() OVER (ORDER BY s DESC) AS rnk,
           ROW_NUMBER() OVER (ORDER BY s DESC, person_id) AS pos
    FROM t
)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.person_id, pe.person_name,
       CAST(r.s AS DECIMAL(20,2)) AS total_amount, CAST(r.n AS BIGINT) AS payments
FROM r LEFT JOIN persons pe ON pe.person_id = r.person_id
WHERE r.pos <= 100
ORDER BY rank, person_id
