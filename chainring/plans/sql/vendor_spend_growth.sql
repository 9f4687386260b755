-- Spend growth between each vendor's successive active months.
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
  FROM orders GROUP BY 1, 2)
SELECT vendor_id, order_month, total_spend AS spend,
       (CAST(total_spend AS DOUBLE) / NULLIF(CAST(lag(total_spend) OVER (PARTITION BY vendor_id ORDER BY order_month) AS DOUBLE), 0) - 1) * 100 AS growth_pct
FROM pbv
