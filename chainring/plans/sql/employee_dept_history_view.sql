-- Every department assignment with department and shift names.
SELECT e.employee_id, d.department_id, d.department_name, d.shift_id, d.shift_name, d.start_date,
       d.end_date
FROM employee_master e, unnest(e.department_history) AS u(d)
