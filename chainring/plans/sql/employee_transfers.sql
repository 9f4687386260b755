-- Employees with more than one assignment, days measured to 2026-01-01 for open ones.
SELECT e.employee_id, any_value(e.first_name || ' ' || e.last_name) AS employee_name, COUNT(*) AS assignments,
       COUNT(*) - 1 AS transfers,
       SUM((epoch_us(COALESCE(d.end_date, TIMESTAMP '2026-01-01')) - epoch_us(d.start_date)) / 86400000000.0) AS total_days,
       SUM((epoch_us(COALESCE(d.end_date, TIMESTAMP '2026-01-01')) - epoch_us(d.start_date)) / 86400000000.0) / COUNT(*) AS avg_days_per_assignment
FROM employee_master e, unnest(e.department_history) AS u(d) GROUP BY e.employee_id HAVING COUNT(*) >= 2
