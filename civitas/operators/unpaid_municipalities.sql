SELECT m.municipality_id, m.municipality_name, m.state
FROM municipalities m
WHERE m.municipality_id NOT IN (
    SELECT municipality_id FROM payments
    WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01')
