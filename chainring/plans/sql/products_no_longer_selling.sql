-- Products without a sale since 2025-01-01.
WITH s AS (
  SELECT d.product_id, MAX(h.order_date) AS last_order_date
  FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
  GROUP BY 1)
SELECT p.product_id, p.name AS product_name,
       CASE WHEN p.discontinued_date IS NULL THEN 'Active' ELSE 'Discontinued' END AS product_status,
       s.last_order_date
FROM product_master p LEFT JOIN s ON s.product_id = p.product_id
WHERE s.last_order_date IS NULL OR s.last_order_date < TIMESTAMP '2025-01-01'
