-- Sales staff with territory, quota, bonus, commission and sales figures.
SELECT e.employee_id AS salesperson_id, e.first_name || ' ' || e.last_name AS salesperson_name,
       e.territory_id, t.name AS territory_name, e.sales_quota, e.bonus, e.commission_pct,
       e.sales_ytd, e.sales_last_year
FROM employee_master e
LEFT JOIN sales_territory t ON t.territory_id = e.territory_id
WHERE e.sales_ytd IS NOT NULL
