-- Headcount, mean latest pay and departments of management against individual contributors.
WITH em AS (
  SELECT e.employee_id, struct_extract(u.d, 'department_name') AS department_name,
         CASE WHEN lower(e.job_title) LIKE '%manager%' OR lower(e.job_title) LIKE '%director%'
                   OR lower(e.job_title) LIKE '%president%' THEN 'Management' ELSE 'Individual Contributor' END AS role_category
  FROM employee_master e
  LEFT JOIN LATERAL (SELECT unnest(list_filter(e.department_history, lambda x: x.end_date IS NULL)) AS d) u ON TRUE),
latest AS (
  SELECT e.employee_id, p.rate FROM employee_master e, unnest(e.pay_history) AS u(p)
  WHERE p.rate_change_date = (SELECT max(x.rate_change_date) FROM unnest(e.pay_history) AS w(x))),
c AS (SELECT role_category, COUNT(*) AS employee_count, COUNT(DISTINCT department_name) AS depts_represented
      FROM em GROUP BY 1),
p AS (SELECT role_category, AVG(CAST(l.rate AS DOUBLE)) AS avg_latest_rate FROM em JOIN latest l USING (employee_id) GROUP BY 1)
SELECT c.role_category, c.employee_count, p.avg_latest_rate, c.depts_represented FROM c LEFT JOIN p USING (role_category)
