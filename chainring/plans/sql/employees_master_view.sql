-- Employees with their open department assignment (null department when none).
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.job_title,
       struct_extract(u.d, 'department_name') AS department_name, e.hire_date
FROM employee_master e
LEFT JOIN LATERAL (SELECT unnest(list_filter(e.department_history, lambda x: x.end_date IS NULL)) AS d) u
       ON TRUE
