-- Employees per department and tenure band at 2026-01-01.
WITH em AS (
  SELECT struct_extract(u.d, 'department_name') AS department_name,
         CAST(trunc((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(e.hire_date)) / 86400000000.0 / 365.25) AS BIGINT) AS y
  FROM employee_master e
  LEFT JOIN LATERAL (SELECT unnest(list_filter(e.department_history, lambda x: x.end_date IS NULL)) AS d) u ON TRUE),
b AS (
  SELECT department_name, CASE WHEN y < 1 THEN '0-1 years' WHEN y < 3 THEN '1-3 years' WHEN y < 5 THEN '3-5 years'
                               WHEN y < 10 THEN '5-10 years' ELSE '10+ years' END AS tenure_bucket, COUNT(*) AS employee_count
  FROM em GROUP BY 1, 2)
SELECT *, CAST(employee_count AS DOUBLE) / SUM(employee_count) OVER (PARTITION BY department_name) * 100 AS dept_pct FROM b
