-- Order lines with order date, customer, territory and product hierarchy.
SELECT d.sales_order_id, d.sales_order_detail_id, h.order_date, d.order_qty, d.product_id,
       p.name AS product_name, p.product_number, p.subcategory_name AS product_subcategory,
       p.category_name AS product_category, d.unit_price, d.unit_price_discount, d.line_total,
       h.customer_id, h.territory_id, t.name AS territory_name
FROM sales_order_detail d
JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
JOIN product_master p ON p.product_id = d.product_id
LEFT JOIN sales_territory t ON t.territory_id = h.territory_id
