-- Monthly orders, revenue, mean order value and distinct customers per salesperson.
SELECT strftime(h.order_date, '%Y-%m') AS order_month, h.salesperson_id,
       any_value(e.first_name || ' ' || e.last_name) AS salesperson_name,
       COUNT(DISTINCT h.sales_order_id) AS order_count,
       CAST(SUM(h.total_due) AS DECIMAL(29,4)) AS total_revenue,
       CAST(SUM(h.total_due) AS DOUBLE) / COUNT(DISTINCT h.sales_order_id) AS avg_order_value,
       COUNT(DISTINCT h.customer_id) AS unique_customers
FROM sales_order_header h
LEFT JOIN employee_master e ON e.employee_id = h.salesperson_id
WHERE h.salesperson_id IS NOT NULL
GROUP BY 1, 2
