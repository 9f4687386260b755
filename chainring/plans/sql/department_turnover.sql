-- Share of ended assignments per department.
SELECT d.department_id, max(d.department_name) AS department_name, COUNT(*) AS assignments,
       COUNT(*) FILTER (WHERE d.end_date IS NOT NULL) AS ended_assignments,
       CAST(COUNT(*) FILTER (WHERE d.end_date IS NOT NULL) AS DOUBLE) / COUNT(*) * 100 AS turnover_pct
FROM employee_master e, unnest(e.department_history) AS u(d) GROUP BY 1
