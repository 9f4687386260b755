-- Line revenue per product category (order lines with a header and product).
SELECT p.category_name AS label, SUM(CAST(d.line_total AS DOUBLE)) AS value
FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
JOIN product_master p ON p.product_id = d.product_id
WHERE p.category_name IS NOT NULL GROUP BY 1
