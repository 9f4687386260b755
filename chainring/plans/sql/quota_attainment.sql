-- Year-to-date sales against a positive quota.
SELECT employee_id AS salesperson_id, first_name || ' ' || last_name AS salesperson_name, sales_ytd,
       sales_quota, CAST(sales_ytd AS DOUBLE) / CAST(sales_quota AS DOUBLE) * 100 AS attainment_pct,
       CASE WHEN CAST(sales_ytd AS DOUBLE) / CAST(sales_quota AS DOUBLE) * 100 >= 100 THEN 'Met' ELSE 'Not Met' END AS quota_status
FROM employee_master WHERE sales_ytd IS NOT NULL AND sales_quota > 0
