-- Distinct non-null outlet states as stored, in code-point order.
SELECT DISTINCT state_outlet FROM gauge_sites WHERE state_outlet IS NOT NULL ORDER BY state_outlet
