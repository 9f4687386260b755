-- Units and revenue per product over all order lines with a header and product.
SELECT d.product_id, any_value(p.name) AS product_name, any_value(p.category_name) AS product_category,
       CAST(SUM(d.order_qty) AS BIGINT) AS total_quantity, CAST(SUM(d.line_total) AS DECIMAL(29,4)) AS total_revenue
FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
JOIN product_master p ON p.product_id = d.product_id GROUP BY d.product_id
