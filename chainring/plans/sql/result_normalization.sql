-- The work-order table with timestamps as day text.
SELECT work_order_id, product_id, order_qty, stocked_qty, scrapped_qty, strftime(start_date, '%Y-%m-%d') AS start_date,
       strftime(end_date, '%Y-%m-%d') AS end_date, strftime(due_date, '%Y-%m-%d') AS due_date, scrap_reason_id,
       scrap_reason, strftime(modified_date, '%Y-%m-%d') AS modified_date
FROM work_order
