-- Monthly orders, revenue, mean order value and distinct customers per territory.
SELECT strftime(h.order_date, '%Y-%m') AS order_month, h.territory_id,
       any_value(t.name) AS territory_name, any_value(t.country_region_code) AS country_code,
       COUNT(DISTINCT h.sales_order_id) AS order_count,
       CAST(SUM(h.total_due) AS DECIMAL(29,4)) AS total_revenue,
       CAST(SUM(h.total_due) AS DOUBLE) / COUNT(DISTINCT h.sales_order_id) AS avg_order_value,
       COUNT(DISTINCT h.customer_id) AS unique_customers
FROM sales_order_header h
LEFT JOIN sales_territory t ON t.territory_id = h.territory_id
GROUP BY 1, 2
