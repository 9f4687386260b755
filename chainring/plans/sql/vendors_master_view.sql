-- One row per vendor.
SELECT vendor_id, max(vendor_account_number) AS account_number, max(vendor_name) AS vendor_name,
       max(credit_rating) AS credit_rating, max(preferred_vendor_status) AS preferred_vendor,
       max(active_flag) AS active_flag,
       CASE WHEN max(active_flag) = 1 THEN 'Active' ELSE 'Inactive' END AS vendor_status
FROM purchase_order_line
GROUP BY vendor_id
