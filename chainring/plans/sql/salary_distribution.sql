-- Mean and quartiles of latest pay by job title and tenure band at 2026-01-01.
WITH latest AS (
  SELECT e.employee_id, e.job_title,
         CAST(trunc((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(e.hire_date)) / 86400000000.0 / 365.25) AS BIGINT) AS y,
         CAST(p.rate AS DOUBLE) AS rate
  FROM employee_master e, unnest(e.pay_history) AS u(p)
  WHERE p.rate_change_date = (SELECT max(x.rate_change_date) FROM unnest(e.pay_history) AS w(x)))
SELECT job_title, CASE WHEN y < 1 THEN '0-1 years' WHEN y < 3 THEN '1-3 years' WHEN y < 5 THEN '3-5 years'
                       WHEN y < 10 THEN '5-10 years' ELSE '10+ years' END AS tenure_bucket,
       COUNT(*) AS employee_count, AVG(rate) AS avg_rate, quantile_cont(rate, 0.25) AS p25_rate,
       quantile_cont(rate, 0.5) AS median_rate, quantile_cont(rate, 0.75) AS p75_rate
FROM latest GROUP BY 1, 2
