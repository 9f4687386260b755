-- Scrap rate, completion rate and mean production days per product.
SELECT w.product_id, any_value(p.name) AS product_name, COUNT(*) AS work_orders,
       CAST(SUM(order_qty) AS BIGINT) AS total_ordered,
       CAST(SUM(scrapped_qty) AS DOUBLE) / NULLIF(SUM(order_qty), 0) * 100 AS scrap_rate_pct,
       CAST(SUM(stocked_qty) AS DOUBLE) / NULLIF(SUM(order_qty), 0) * 100 AS completion_rate_pct,
       AVG((epoch_us(end_date) - epoch_us(start_date)) / 86400000000.0) AS avg_production_days
FROM work_order w JOIN product_master p ON p.product_id = w.product_id GROUP BY w.product_id
