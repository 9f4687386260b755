-- Five territories with the fastest 2025 revenue growth against 2024.
WITH g AS (
  SELECT territory_name,
         CAST(COALESCE(SUM(CASE WHEN year(order_date) = 2025 THEN total_due END), 0) AS DECIMAL(29,4)) AS revenue_current,
         CAST(COALESCE(SUM(CASE WHEN year(order_date) = 2024 THEN total_due END), 0) AS DECIMAL(29,4)) AS revenue_previous
  FROM (SELECT h.*, COALESCE(c.first_name || ' ' || c.last_name, c.store_name) AS customer_name, t.name AS territory_name, CASE h.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered' WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE 'Unknown' END AS status_name, sp.first_name || ' ' || sp.last_name AS salesperson_name FROM sales_order_header h LEFT JOIN sales_customer c ON c.customer_id = h.customer_id LEFT JOIN sales_territory t ON t.territory_id = h.territory_id LEFT JOIN (SELECT * FROM employee_master WHERE sales_ytd IS NOT NULL) sp ON sp.employee_id = h.salesperson_id) v WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2026-01-01'
  GROUP BY territory_name)
SELECT territory_name, revenue_current, revenue_previous,
       (CAST(revenue_current AS DOUBLE) / NULLIF(CAST(revenue_previous AS DOUBLE), 0) - 1) * 100 AS growth_pct
FROM g ORDER BY growth_pct DESC NULLS LAST, territory_name ASC NULLS LAST LIMIT 5
