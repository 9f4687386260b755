-- Mean tenure and share still assigned per latest department at 2026-01-01.
WITH e AS (
  SELECT struct_extract(list_max(list_transform(department_history, lambda d: {'s': d.start_date, 'id': d.department_id, 'name': d.department_name})), 'name') AS department_name,
         list_bool_or(list_transform(department_history, lambda d: d.end_date IS NULL)) AS retained,
         (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(hire_date)) / 86400000000.0 / 365.25 AS tenure_years
  FROM employee_master)
SELECT department_name, COUNT(*) AS employees, AVG(tenure_years) AS avg_tenure_years,
       CAST(COUNT(*) FILTER (WHERE retained) AS DOUBLE) / COUNT(*) * 100 AS retained_pct
FROM e GROUP BY 1
