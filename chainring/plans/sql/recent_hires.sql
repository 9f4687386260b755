-- Employees hired in 2025.
SELECT employee_id, first_name || ' ' || last_name AS employee_name, job_title, hire_date
FROM employee_master WHERE hire_date >= TIMESTAMP '2025-01-01' AND hire_date <= TIMESTAMP '2026-01-01'
