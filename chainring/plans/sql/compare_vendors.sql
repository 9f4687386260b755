-- Monthly-spend statistics of vendors 8000000001, 8000000002 and 8000000003.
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
SELECT vendor_id, max(vendor_name) AS vendor_name, COUNT(*) AS months,
       AVG(CAST(total_spend AS DOUBLE)) AS mean_monthly_spend, STDDEV_SAMP(CAST(total_spend AS DOUBLE)) AS stddev_monthly_spend,
       CAST(MIN(total_spend) AS DECIMAL(38,4)) AS min_monthly_spend, CAST(MAX(total_spend) AS DECIMAL(38,4)) AS max_monthly_spend,
       STDDEV_SAMP(CAST(total_spend AS DOUBLE)) / NULLIF(AVG(CAST(total_spend AS DOUBLE)), 0) AS variation_coefficient
FROM pbv WHERE vendor_id IN (8000000001, 8000000002, 8000000003) GROUP BY vendor_id
