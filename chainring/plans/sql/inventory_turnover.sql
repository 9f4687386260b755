-- Units sold against units on hand per product.
WITH sold AS (
  SELECT d.product_id, SUM(d.order_qty) AS q
  FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id GROUP BY 1),
hand AS (
  SELECT p.product_id, SUM(i.quantity) AS q, COUNT(*) AS n FROM product_master p, unnest(p.inventory) AS u(i) GROUP BY 1)
SELECT p.product_id, p.name AS product_name, CAST(COALESCE(sold.q, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(hand.q, 0) AS BIGINT) AS units_on_hand,
       CAST(COALESCE(sold.q, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(hand.q, 0) AS DOUBLE), 0) AS turnover
FROM product_master p LEFT JOIN sold ON sold.product_id = p.product_id
LEFT JOIN hand ON hand.product_id = p.product_id
WHERE sold.q IS NOT NULL OR hand.n > 0
