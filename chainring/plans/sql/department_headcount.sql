-- Employees per current department with group and share.
WITH em AS (
  SELECT e.employee_id, struct_extract(u.d, 'department_name') AS department_name
  FROM employee_master e
  LEFT JOIN LATERAL (SELECT unnest(list_filter(e.department_history, lambda x: x.end_date IS NULL)) AS d) u ON TRUE),
g AS (SELECT d.department_name, max(d.group_name) AS group_name
      FROM employee_master e, unnest(e.department_history) AS u(d) GROUP BY 1)
SELECT em.department_name, any_value(g.group_name) AS group_name, COUNT(*) AS headcount,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM em) * 100 AS share_pct
FROM em LEFT JOIN g ON g.department_name = em.department_name GROUP BY em.department_name
