WITH t AS (
    SELECT person_id,
           MIN(reference_month) AS first_month,
           MAX(reference_month) AS last_month,
           COUNT(DISTINCT reference_month) AS months_paid,
           COUNT(*) AS payments,
           SUM(amount) AS total,
           COUNT(DISTINCT municipality_id) AS codes
    FROM payments
    WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01'
    GROUP BY person_id
)
SELECT person_id, first_month, last_month,
       CAST(months_paid AS BIGINT) AS months_paid,
       CAST(payments AS BIGINT) AS payments,
       CAST(total AS DECIMAL(20,2)) AS total_amount,
       CAST(codes AS BIGINT) AS municipalities,
       months_paid = (year(last_month) * 12 + month(last_month)) - (year(first_month) * 12 + month(first_month)) + 1
           AS without_gap
FROM t
