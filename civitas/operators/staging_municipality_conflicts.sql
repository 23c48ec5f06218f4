WITH good AS ({good_rows}), keyed AS (
    SELECT CAST(municipality_id AS INTEGER) AS municipality_id, municipality_name, state FROM good
), pairs AS (
    SELECT municipality_id, municipality_name, state, COUNT(*) AS n,
           ROW_NUMBER() OVER (PARTITION BY municipality_id ORDER BY municipality_name, state) AS rn
    FROM keyed GROUP BY municipality_id, municipality_name, state
), agg AS (
    SELECT municipality_id, COUNT(*) AS variants, SUM(n) AS rows_seen
    FROM pairs GROUP BY municipality_id HAVING COUNT(*) >= 2
)
SELECT a.municipality_id, CAST(a.variants AS BIGINT) AS variants, CAST(a.rows_seen AS BIGINT) AS rows,
       p.municipality_name AS chosen_name, p.state AS chosen_state
FROM agg a JOIN pairs p ON p.municipality_id = a.municipality_id AND p.rn = 1
