-- Components needed by work orders in progress, against stock and open purchase orders.
WITH need AS (
  SELECT b.component_id, SUM(w.order_qty * b.per_assembly_qty) AS q, COUNT(DISTINCT w.work_order_id) AS n
  FROM work_order w JOIN bill_of_materials b ON b.product_assembly_id = w.product_id
  WHERE w.end_date IS NULL AND b.end_date IS NULL GROUP BY 1),
hand AS (SELECT p.product_id, SUM(i.quantity) AS q FROM product_master p, unnest(p.inventory) AS u(i) GROUP BY 1),
bought AS (SELECT product_id, SUM(order_qty) AS q FROM purchase_order_line WHERE status IN (1, 2) GROUP BY 1)
SELECT n.component_id, p.name AS component_name, n.q AS required_qty, n.n AS work_order_count,
       CAST(COALESCE(h.q, 0) AS BIGINT) AS on_hand_qty, CAST(COALESCE(b.q, 0) AS BIGINT) AS on_order_qty,
       GREATEST(n.q - COALESCE(h.q, 0) - COALESCE(b.q, 0), 0) AS shortage_qty
FROM need n LEFT JOIN product_master p ON p.product_id = n.component_id
LEFT JOIN hand h ON h.product_id = n.component_id LEFT JOIN bought b ON b.product_id = n.component_id
