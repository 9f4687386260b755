-- Pending orders since 2022 per vendor, aged at 2026-01-01.
WITH po AS (
  SELECT purchase_order_id, max(status) AS status, max(order_date) AS order_date, max(vendor_id) AS vendor_id,
         max(vendor_name) AS vendor_name, max(total_due) AS total_due
  FROM purchase_order_line GROUP BY 1),
vend AS (SELECT vendor_id, max(credit_rating) AS credit_rating, max(preferred_vendor_status) AS preferred_vendor
         FROM purchase_order_line GROUP BY 1)
SELECT po.vendor_id, max(vendor_name) AS vendor_name, COUNT(*) AS pending_count,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS pending_amount,
       CAST(SUM(total_due) AS DOUBLE) / COUNT(*) AS avg_pending_value,
       (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(MIN(order_date))) / 86400000000.0 AS oldest_age_days,
       any_value(vend.credit_rating) AS credit_rating, any_value(vend.preferred_vendor) AS preferred_vendor
FROM po LEFT JOIN vend ON vend.vendor_id = po.vendor_id
WHERE status = 1 AND order_date >= TIMESTAMP '2022-01-01' GROUP BY po.vendor_id
