-- Customers with revenue above zero: first order, orders, revenue and mean value.
SELECT h.customer_id, any_value(COALESCE(c.first_name || ' ' || c.last_name, c.store_name)) AS customer_name,
       MIN(h.order_date) AS first_order_date, COUNT(*) AS order_count,
       CAST(SUM(h.total_due) AS DECIMAL(29,4)) AS total_revenue,
       CAST(SUM(h.total_due) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM sales_order_header h LEFT JOIN sales_customer c ON c.customer_id = h.customer_id
GROUP BY h.customer_id HAVING SUM(h.total_due) > 0
