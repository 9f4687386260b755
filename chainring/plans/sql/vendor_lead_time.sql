-- Mean lead days per vendor and order year, and the change from the prior year.
WITH po AS (
  SELECT purchase_order_id, max(order_date) AS order_date, max(ship_date) AS ship_date,
         max(vendor_id) AS vendor_id, max(vendor_name) AS vendor_name
  FROM purchase_order_line GROUP BY 1),
y AS (
  SELECT vendor_id, CAST(year(order_date) AS INTEGER) AS order_year, max(vendor_name) AS vendor_name,
         COUNT(*) AS po_count, AVG((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) AS avg_lead_days
  FROM po WHERE ship_date IS NOT NULL GROUP BY 1, 2)
SELECT *, avg_lead_days - lag(avg_lead_days) OVER (PARTITION BY vendor_id ORDER BY order_year) AS change_days FROM y
