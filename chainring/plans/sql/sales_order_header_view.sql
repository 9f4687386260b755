-- Sales orders with status label and resolved customer, salesperson and territory names.
SELECT h.sales_order_id, h.revision_number, h.order_date, h.due_date, h.ship_date, h.status,
       CASE h.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                     WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled'
                     ELSE 'Unknown' END AS status_name,
       h.online_order_flag, h.sales_order_number, h.purchase_order_number, h.account_number,
       h.customer_id, COALESCE(c.first_name || ' ' || c.last_name, c.store_name) AS customer_name,
       h.salesperson_id, sp.first_name || ' ' || sp.last_name AS salesperson_name,
       h.territory_id, t.name AS territory_name, t.country_region_code AS territory_country,
       t.group_name AS territory_group, h.subtotal, h.tax_amt, h.freight, h.total_due, h.comment
FROM sales_order_header h
LEFT JOIN sales_customer c ON c.customer_id = h.customer_id
LEFT JOIN (SELECT * FROM employee_master WHERE sales_ytd IS NOT NULL) sp
       ON sp.employee_id = h.salesperson_id
LEFT JOIN sales_territory t ON t.territory_id = h.territory_id
