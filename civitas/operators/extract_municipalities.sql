WITH good AS ({good_rows}), r AS (
    SELECT CAST(municipality_id AS INTEGER) AS municipality_id, municipality_name, state,
           ROW_NUMBER() OVER (PARTITION BY CAST(municipality_id AS INTEGER) ORDER BY municipality_name, state) AS rn
    FROM good
)
SELECT municipality_id, municipality_name, state FROM r WHERE rn = 1
