-- Work orders with product name, scrap reason and progress status.
SELECT w.work_order_id, w.product_id, p.name AS product_name, w.order_qty, w.stocked_qty,
       w.scrapped_qty, w.start_date, w.end_date, w.due_date, w.scrap_reason_id,
       CASE WHEN w.scrap_reason_id IS NOT NULL THEN w.scrap_reason END AS scrap_reason,
       CASE WHEN w.end_date IS NULL THEN 'In Progress'
            WHEN w.scrapped_qty > 0 THEN 'Completed with Scrap' ELSE 'Completed' END
           AS work_order_status
FROM work_order w
JOIN product_master p ON p.product_id = w.product_id
