-- One row per purchase order.
SELECT purchase_order_id, max(revision_number) AS revision_number, max(status) AS status,
       CASE max(status) WHEN 1 THEN 'Pending' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Rejected'
                        WHEN 4 THEN 'Complete' ELSE 'Unknown' END AS status_name,
       max(order_date) AS order_date, max(ship_date) AS ship_date, max(vendor_id) AS vendor_id,
       max(vendor_name) AS vendor_name, max(ship_method) AS ship_method_name,
       max(subtotal) AS subtotal, max(tax_amt) AS tax_amt, max(freight) AS freight,
       max(total_due) AS total_due
FROM purchase_order_line
GROUP BY purchase_order_id
