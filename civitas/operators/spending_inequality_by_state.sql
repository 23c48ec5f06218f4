WITH totals AS (
    SELECT m.state, year(p.reference_month)::INT AS year, p.person_id, sum(p.amount) AS total
    FROM payments p JOIN municipalities m USING (municipality_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY total DESC) AS place,
           count(*) OVER (PARTITION BY state, year) AS n
    FROM totals
), gaps AS (
    SELECT a.state, a.year, sum(abs(a.total - b.total)) AS gaps
    FROM totals a JOIN totals b USING (state, year)
    GROUP BY ALL
)
SELECT state, year, count(*) AS beneficiaries,
       100.0::DOUBLE * sum(total) FILTER (place <= ceil(n / 100.0)) / nullif(sum(total), 0) AS top_1_pct_share,
       100.0::DOUBLE * sum(total) FILTER (place <= ceil(n / 10.0)) / nullif(sum(total), 0) AS top_10_pct_share,
       any_value(gaps)::DOUBLE / (2 * count(*) * nullif(sum(total), 0)::DOUBLE) AS gini
FROM ranked JOIN gaps USING (state, year)
GROUP BY state, year
