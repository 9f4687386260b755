-- Every pay-rate change.
SELECT e.employee_id, p.rate_change_date, p.rate, p.pay_frequency
FROM employee_master e, unnest(e.pay_history) AS u(p)
