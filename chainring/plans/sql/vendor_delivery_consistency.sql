-- Mean and spread of lead days per vendor, steadiest first.
WITH po AS (
  SELECT purchase_order_id, max(order_date) AS order_date, max(ship_date) AS ship_date,
         max(vendor_id) AS vendor_id, max(vendor_name) AS vendor_name
  FROM purchase_order_line GROUP BY 1),
v AS (
  SELECT vendor_id, max(vendor_name) AS vendor_name, COUNT(*) AS po_count,
         AVG((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) AS avg_lead_days,
         STDDEV_SAMP((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) AS stddev_lead_days
  FROM po WHERE ship_date IS NOT NULL GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY round(stddev_lead_days, 9) ASC NULLS LAST, vendor_id) AS INTEGER) AS consistency_rank FROM v
