-- Share of lines shipped after their due date, and mean delay, per vendor.
WITH ship AS (SELECT purchase_order_id, max(ship_date) AS ship_date FROM purchase_order_line GROUP BY 1),
l AS (SELECT l.vendor_id, l.vendor_name, l.due_date, s.ship_date
      FROM purchase_order_line l JOIN product_master p ON p.product_id = l.product_id
      JOIN ship s ON s.purchase_order_id = l.purchase_order_id WHERE s.ship_date IS NOT NULL)
SELECT vendor_id, max(vendor_name) AS vendor_name, COUNT(*) AS shipped_lines,
       COUNT(*) FILTER (WHERE ship_date > due_date) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE ship_date > due_date) AS DOUBLE) / COUNT(*) * 100 AS late_share_pct,
       AVG((epoch_us(ship_date) - epoch_us(due_date)) / 86400000000.0) FILTER (WHERE ship_date > due_date) AS avg_delay_days
FROM l GROUP BY vendor_id
