-- Orders of one display name (by default that of customer 11000000001) since 2024-01-01.
WITH v AS (SELECT h.*, COALESCE(c.first_name || ' ' || c.last_name, c.store_name) AS customer_name, t.name AS territory_name, CASE h.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered' WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE 'Unknown' END AS status_name, sp.first_name || ' ' || sp.last_name AS salesperson_name FROM sales_order_header h LEFT JOIN sales_customer c ON c.customer_id = h.customer_id LEFT JOIN sales_territory t ON t.territory_id = h.territory_id LEFT JOIN (SELECT * FROM employee_master WHERE sales_ytd IS NOT NULL) sp ON sp.employee_id = h.salesperson_id),
     who AS (SELECT COALESCE(first_name || ' ' || last_name, store_name) AS n
             FROM sales_customer WHERE customer_id = 11000000001)
SELECT (SELECT n FROM who) AS customer_name, COUNT(*) AS order_count,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS total_revenue,
       CAST(SUM(total_due) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_order_value,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM v WHERE customer_name = (SELECT n FROM who) AND order_date >= TIMESTAMP '2024-01-01 00:00:00'
