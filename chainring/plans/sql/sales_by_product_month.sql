-- Monthly orders, units, revenue and mean unit price per product.
SELECT strftime(h.order_date, '%Y-%m') AS order_month, d.product_id,
       any_value(p.name) AS product_name, any_value(p.subcategory_name) AS product_subcategory,
       any_value(p.category_name) AS product_category,
       COUNT(DISTINCT d.sales_order_id) AS order_count,
       CAST(SUM(d.order_qty) AS BIGINT) AS total_quantity,
       CAST(SUM(d.line_total) AS DECIMAL(29,4)) AS total_revenue,
       AVG(CAST(d.unit_price AS DOUBLE)) AS avg_unit_price
FROM sales_order_detail d
JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
JOIN product_master p ON p.product_id = d.product_id
GROUP BY 1, 2
