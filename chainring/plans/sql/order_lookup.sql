-- Orders of territory 'Pacific Coast' since 2025-01-01.
SELECT sales_order_id, order_date, customer_name, territory_name, status_name, total_due
FROM (SELECT h.*, COALESCE(c.first_name || ' ' || c.last_name, c.store_name) AS customer_name, t.name AS territory_name, CASE h.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered' WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE 'Unknown' END AS status_name, sp.first_name || ' ' || sp.last_name AS salesperson_name FROM sales_order_header h LEFT JOIN sales_customer c ON c.customer_id = h.customer_id LEFT JOIN sales_territory t ON t.territory_id = h.territory_id LEFT JOIN (SELECT * FROM employee_master WHERE sales_ytd IS NOT NULL) sp ON sp.employee_id = h.salesperson_id) v
WHERE territory_name = 'Pacific Coast' AND order_date >= TIMESTAMP '2025-01-01 00:00:00'
