WITH good AS ({good_rows}), spellings AS (
    SELECT CAST(municipality_id AS INTEGER) AS municipality_id, municipality_name AS staging_name,
           state AS staging_state, COUNT(*) AS n
    FROM good GROUP BY 1, 2, 3
)
SELECT s.municipality_id, s.staging_name, s.staging_state,
       m.municipality_name AS registry_name, m.state AS registry_state,
       CAST(s.n AS BIGINT) AS rows,
       (regexp_replace(trim(upper(strip_accents(s.staging_name))), '\s+', ' ', 'g')
            = regexp_replace(trim(upper(strip_accents(m.municipality_name))), '\s+', ' ', 'g')
        AND regexp_replace(trim(upper(strip_accents(s.staging_state))), '\s+', ' ', 'g')
            = regexp_replace(trim(upper(strip_accents(m.state))), '\s+', ' ', 'g')) AS same_when_normalized
FROM spellings s JOIN municipalities m ON m.municipality_id = s.municipality_id
WHERE s.staging_name <> m.municipality_name OR s.staging_state <> m.state
