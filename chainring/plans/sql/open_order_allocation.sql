WITH l AS (
    SELECT d.sales_order_id, d.sales_order_detail_id, d.product_id, h.due_date, d.order_qty,
           greatest(d.order_qty, 0) AS wanted,
           greatest(coalesce(list_sum([x.quantity FOR x IN p.inventory]), 0), 0) AS stock
    FROM sales_order_detail d JOIN sales_order_header h USING (sales_order_id)
    LEFT JOIN product_master p ON p.product_id = d.product_id
    WHERE h.status IN (1, 2, 3)),
a AS (
    SELECT *, greatest(0, least(wanted, stock - coalesce(sum(wanted) OVER (
        PARTITION BY product_id ORDER BY due_date, sales_order_id, sales_order_detail_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)))::BIGINT AS allocated_qty
    FROM l)
SELECT sales_order_id, sales_order_detail_id, product_id, due_date, order_qty, allocated_qty,
       wanted - allocated_qty AS short_qty,
       bool_and(wanted = allocated_qty) OVER (PARTITION BY sales_order_id) AS order_ready
FROM a
