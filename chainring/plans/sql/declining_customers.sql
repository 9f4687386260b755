-- Customers with fewer orders in the last six months of 2025 than in the six before.
WITH w AS (
  SELECT customer_id,
         COUNT(*) FILTER (WHERE order_date < TIMESTAMP '2025-07-01') AS prior_orders,
         COUNT(*) FILTER (WHERE order_date >= TIMESTAMP '2025-07-01') AS recent_orders
  FROM sales_order_header
  WHERE order_date >= TIMESTAMP '2025-01-01' AND order_date < TIMESTAMP '2026-01-01'
  GROUP BY customer_id)
SELECT w.customer_id, COALESCE(c.first_name || ' ' || c.last_name, c.store_name) AS customer_name,
       prior_orders, recent_orders, recent_orders - prior_orders AS order_change
FROM w LEFT JOIN sales_customer c ON c.customer_id = w.customer_id
WHERE recent_orders - prior_orders < 0
