WITH r AS (
    SELECT *, (person_id IS NULL OR person_id = '') AS blank FROM payment_rows
), v AS (
    SELECT *, 'municipality_id' AS column_name, 'missing' AS rule FROM r WHERE municipality_id IS NULL
    UNION ALL
    SELECT *, 'municipality_id', 'bad_value' FROM r
    WHERE municipality_id IS NOT NULL
      AND NOT (regexp_full_match(municipality_id, '[0-9]+') AND TRY_CAST(municipality_id AS INTEGER) IS NOT NULL)
    UNION ALL
    SELECT *, 'municipality_name', 'missing' FROM r WHERE municipality_name IS NULL
    UNION ALL
    SELECT *, 'municipality_name', 'too_long' FROM r WHERE length(municipality_name) > 100
    UNION ALL
    SELECT *, 'state', 'missing' FROM r WHERE state IS NULL
    UNION ALL
    SELECT *, 'state', 'too_long' FROM r WHERE length(state) > 2
    UNION ALL
    SELECT *, 'person_id', 'bad_value' FROM r
    WHERE NOT blank AND NOT (regexp_full_match(person_id, '[0-9]+') AND TRY_CAST(person_id AS BIGINT) IS NOT NULL)
    UNION ALL
    SELECT *, 'person_name', 'missing' FROM r WHERE NOT blank AND person_name IS NULL
    UNION ALL
    SELECT *, 'person_name', 'too_long' FROM r WHERE NOT blank AND length(person_name) > 150
    UNION ALL
    SELECT *, 'tax_id', 'too_long' FROM r WHERE NOT blank AND length(tax_id) > 14
    UNION ALL
    SELECT *, 'competence_month', 'missing' FROM r WHERE NOT blank AND competence_month IS NULL
    UNION ALL
    SELECT *, 'competence_month', 'bad_value' FROM r
    WHERE NOT blank AND competence_month IS NOT NULL
      AND NOT (regexp_full_match(competence_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               AND try_strptime(competence_month, '%Y-%m-%d') IS NOT NULL)
    UNION ALL
    SELECT *, 'reference_month', 'missing' FROM r WHERE NOT blank AND reference_month IS NULL
    UNION ALL
    SELECT *, 'reference_month', 'bad_value' FROM r
    WHERE NOT blank AND reference_month IS NOT NULL
      AND NOT (regexp_full_match(reference_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               AND try_strptime(reference_month, '%Y-%m-%d') IS NOT NULL)
    UNION ALL
    SELECT *, 'amount', 'missing' FROM r WHERE NOT blank AND amount IS NULL
    UNION ALL
    SELECT *, 'amount', 'bad_value' FROM r
    WHERE NOT blank AND amount IS NOT NULL
      AND NOT (regexp_full_match(replace(amount, ',', '.'), '[+-]?[0-9]+([.][0-9]{1,2})?')
               AND abs(TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2))) < 100000000)
)
SELECT competence_month, reference_month, state, municipality_id, municipality_name, tax_id, person_id, person_name,
       amount, column_name, rule
FROM v
