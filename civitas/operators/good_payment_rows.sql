SELECT r.*
FROM payment_rows r
WHERE r.municipality_id IS NOT NULL
  AND regexp_full_match(r.municipality_id, '[0-9]+')
  AND TRY_CAST(r.municipality_id AS INTEGER) IS NOT NULL
  AND r.municipality_name IS NOT NULL AND length(r.municipality_name) <= 100
  AND r.state IS NOT NULL AND length(r.state) <= 2
  AND (
    r.person_id IS NULL OR r.person_id = ''
    OR (
      regexp_full_match(r.person_id, '[0-9]+') AND TRY_CAST(r.person_id AS BIGINT) IS NOT NULL
      AND r.person_name IS NOT NULL AND length(r.person_name) <= 150
      AND (r.tax_id IS NULL OR length(r.tax_id) <= 14)
      AND r.competence_month IS NOT NULL AND regexp_full_match(r.competence_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(r.competence_month, '%Y-%m-%d') IS NOT NULL
      AND r.reference_month IS NOT NULL AND regexp_full_match(r.reference_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(r.reference_month, '%Y-%m-%d') IS NOT NULL
      AND r.amount IS NOT NULL AND regexp_full_match(replace(r.amount, ',', '.'), '[+-]?[0-9]+([.][0-9]{1,2})?')
      AND abs(TRY_CAST(replace(r.amount, ',', '.') AS DECIMAL(18,2))) < 100000000
    )
  )
