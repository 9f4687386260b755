-- Vendors breaching a 5% rejection or 95% fill limit since 2022-01.
WITH orders AS (
  SELECT purchase_order_id, strftime(order_date, '%Y-%m') AS order_month, vendor_id,
         max(vendor_name) AS vendor_name, COUNT(*) AS lines, SUM(total_due) AS line_spend,
         max(total_due) AS order_total, SUM(order_qty) AS qty, SUM(received_qty) AS received,
         SUM(rejected_qty) AS rejected
  FROM purchase_order_line GROUP BY 1, 2, 3),
pbv AS (
  SELECT order_month, vendor_id, max(vendor_name) AS vendor_name, COUNT(*) AS po_count,
         CAST(SUM(line_spend) AS DECIMAL(29,4)) AS total_spend, CAST(SUM(qty) AS BIGINT) AS total_quantity,
         CAST(SUM(received) AS BIGINT) AS total_received, CAST(SUM(rejected) AS BIGINT) AS total_rejected,
         CAST(SUM(order_total) AS DECIMAL(29,4)) AS header_spend
  FROM orders GROUP BY 1, 2),
v AS (
  SELECT vendor_id, max(vendor_name) AS vendor_name, CAST(SUM(total_quantity) AS BIGINT) AS total_ordered,
         CAST(SUM(total_received) AS BIGINT) AS total_received, CAST(SUM(total_rejected) AS BIGINT) AS total_rejected,
         CAST(SUM(total_spend) AS DECIMAL(38,4)) AS total_spend, CAST(SUM(po_count) AS BIGINT) AS po_count
  FROM pbv WHERE order_month >= '2022-01' GROUP BY vendor_id)
SELECT vendor_id, vendor_name, total_ordered, total_received, total_rejected,
       CAST(total_rejected AS DOUBLE) / NULLIF(total_received, 0) * 100 AS rejection_rate_pct,
       CAST(total_received AS DOUBLE) / NULLIF(total_ordered, 0) * 100 AS fill_rate_pct, total_spend, po_count
FROM v
WHERE CAST(total_rejected AS DOUBLE) / NULLIF(total_received, 0) * 100 > 5
   OR CAST(total_received AS DOUBLE) / NULLIF(total_ordered, 0) * 100 < 95
