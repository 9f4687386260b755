-- Departments and their groups.
SELECT d.department_id, max(d.department_name) AS department_name, max(d.group_name) AS group_name
FROM employee_master e, unnest(e.department_history) AS u(d)
GROUP BY 1
