-- Finished work orders with scrap per product and scrap reason.
SELECT w.product_id, any_value(p.name) AS product_name,
       CASE WHEN w.scrap_reason_id IS NOT NULL THEN w.scrap_reason END AS scrap_reason,
       COUNT(*) AS work_orders, CAST(SUM(order_qty) AS BIGINT) AS total_ordered,
       CAST(SUM(scrapped_qty) AS BIGINT) AS total_scrapped, CAST(SUM(stocked_qty) AS BIGINT) AS total_stocked,
       CAST(SUM(scrapped_qty) AS DOUBLE) / NULLIF(SUM(order_qty), 0) * 100 AS scrap_rate_pct,
       CAST(SUM(stocked_qty) AS DOUBLE) / NULLIF(SUM(order_qty), 0) * 100 AS completion_rate_pct
FROM work_order w JOIN product_master p ON p.product_id = w.product_id
WHERE w.end_date IS NOT NULL AND w.scrapped_qty > 0 GROUP BY 1, 3
