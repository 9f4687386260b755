-- Latest-rate statistics per current department and pay frequency.
WITH latest AS (
  SELECT e.employee_id, p.rate, p.pay_frequency
  FROM employee_master e, unnest(e.pay_history) AS u(p)
  WHERE p.rate_change_date = (SELECT max(x.rate_change_date) FROM unnest(e.pay_history) AS w(x))),
em AS (
  SELECT e.employee_id, struct_extract(u.d, 'department_name') AS department_name
  FROM employee_master e
  LEFT JOIN LATERAL (SELECT unnest(list_filter(e.department_history, lambda x: x.end_date IS NULL)) AS d) u ON TRUE)
SELECT em.department_name, l.pay_frequency, COUNT(*) AS employee_count, AVG(CAST(l.rate AS DOUBLE)) AS avg_rate,
       MIN(l.rate) AS min_rate, MAX(l.rate) AS max_rate, STDDEV_SAMP(CAST(l.rate AS DOUBLE)) AS stddev_rate,
       CAST(MAX(l.rate) - MIN(l.rate) AS DECIMAL(19,4)) AS rate_range
FROM latest l JOIN em ON em.employee_id = l.employee_id GROUP BY 1, 2
