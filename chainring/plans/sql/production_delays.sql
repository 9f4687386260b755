-- Late work orders of the best-selling product, by scrap reason.
WITH top AS (
  SELECT d.product_id FROM sales_order_detail d
  JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
  JOIN product_master p ON p.product_id = d.product_id
  GROUP BY 1 ORDER BY SUM(d.order_qty) DESC, d.product_id LIMIT 1)
SELECT CASE WHEN w.scrap_reason_id IS NOT NULL THEN w.scrap_reason END AS scrap_reason, COUNT(*) AS late_orders,
       AVG((epoch_us(w.end_date) - epoch_us(w.due_date)) / 86400000000.0) AS avg_delay_days
FROM work_order w JOIN product_master p ON p.product_id = w.product_id
WHERE w.product_id = (SELECT product_id FROM top) AND w.end_date > w.due_date GROUP BY 1
