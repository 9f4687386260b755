-- Revenue and orders by month and territory since 2024-01.
SELECT strftime(h.order_date, '%Y-%m') AS order_month, h.territory_id, any_value(t.name) AS territory_name,
       CAST(SUM(h.total_due) AS DECIMAL(29,4)) AS total_revenue, COUNT(DISTINCT h.sales_order_id) AS order_count
FROM sales_order_header h LEFT JOIN sales_territory t ON t.territory_id = h.territory_id
WHERE h.order_date >= TIMESTAMP '2024-01-01' GROUP BY 1, 2
