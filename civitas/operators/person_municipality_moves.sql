WITH chosen AS (
    SELECT person_id, date_trunc('month', reference_month)::DATE AS month, municipality_id
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY person_id, month ORDER BY competence_month, municipality_id) = 1
), followed AS (
    SELECT person_id, month, lag(month) OVER w AS previous_month, lag(municipality_id) OVER w AS from_municipality_id,
           municipality_id AS to_municipality_id
    FROM chosen WINDOW w AS (PARTITION BY person_id ORDER BY month)
)
SELECT * FROM followed WHERE from_municipality_id != to_municipality_id
