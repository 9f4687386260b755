-- The 20 vendors with the largest spend, with share and cumulative share.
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
  SELECT vendor_id, max(vendor_name) AS vendor_name, CAST(SUM(total_spend) AS DECIMAL(38,4)) AS total_spend,
         COUNT(*) AS active_months, CAST(SUM(po_count) AS BIGINT) AS po_count
  FROM pbv GROUP BY vendor_id),
s AS (
  SELECT *, CAST(total_spend AS DOUBLE) / active_months AS avg_monthly_spend,
         CAST(total_spend AS DOUBLE) / (SELECT CAST(SUM(total_spend) AS DOUBLE) FROM v) * 100 AS share_pct,
         row_number() OVER (ORDER BY total_spend DESC, vendor_id) AS r
  FROM v)
SELECT CAST(r AS INTEGER) AS spend_rank, vendor_id, vendor_name, total_spend, active_months, po_count,
       avg_monthly_spend, share_pct, SUM(share_pct) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share_pct
FROM s WHERE r <= 20
