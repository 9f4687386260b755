-- Documents whose quantity differs from their booked movements, and movements without a document.
WITH tx AS (
  SELECT DISTINCT transaction_id, UPPER(TRIM(transaction_type, E' \t\n\r')) AS kind, reference_order_id,
         reference_order_line_id, quantity FROM transaction_history),
posted AS (
  SELECT kind, CASE kind WHEN 'W' THEN reference_order_id ELSE reference_order_line_id END AS id,
         SUM(quantity) AS q, COUNT(*) AS n FROM tx WHERE kind IN ('S', 'W', 'P') GROUP BY 1, 2),
doc AS (
  SELECT 'S' AS kind, sales_order_detail_id AS id, order_qty AS q FROM sales_order_detail UNION ALL
  SELECT 'W', work_order_id, stocked_qty FROM work_order UNION ALL
  SELECT 'P', purchase_order_detail_id, COALESCE(received_qty, 0) FROM purchase_order_line)
SELECT COALESCE(d.kind, p.kind) AS movement_type, COALESCE(d.id, p.id) AS document_id,
       CAST(d.q AS BIGINT) AS document_qty, CAST(COALESCE(p.q, 0) AS BIGINT) AS posted_qty,
       COALESCE(p.n, 0) AS movement_count,
       CASE WHEN d.id IS NULL THEN 'no document' WHEN p.id IS NULL THEN 'not posted'
            WHEN p.q < d.q THEN 'under' ELSE 'over' END AS finding
FROM doc d FULL JOIN posted p ON p.kind = d.kind AND p.id = d.id
WHERE d.id IS NULL OR COALESCE(p.q, 0) <> d.q
