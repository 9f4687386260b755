-- Purchase-order lines with product name and vendor.
SELECT l.purchase_order_id, l.purchase_order_detail_id, l.order_date, l.due_date, l.product_id,
       p.name AS product_name, l.order_qty, l.unit_price, l.line_total, l.received_qty,
       l.rejected_qty, l.stocked_qty, l.vendor_id, l.vendor_name
FROM purchase_order_line l
JOIN product_master p ON p.product_id = l.product_id
