WITH paid AS (
    SELECT DISTINCT m.state, p.person_id, date_trunc('month', p.reference_month)::DATE AS month
    FROM payments p JOIN municipalities m USING (municipality_id)
), cohorts AS (
    SELECT state, person_id, min(month) AS cohort_month FROM paid GROUP BY ALL
), sizes AS (
    SELECT state, cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT state, cohort_month, month, cohort_size, count(*) AS beneficiaries, 100.0::DOUBLE * count(*) / cohort_size AS retained_pct
FROM paid JOIN cohorts USING (state, person_id) JOIN sizes USING (state, cohort_month)
GROUP BY state, cohort_month, month, cohort_size
