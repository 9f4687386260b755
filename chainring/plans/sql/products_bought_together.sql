-- Pairs of products in the same order, and how much more often than chance.
WITH l AS (
  SELECT DISTINCT d.sales_order_id AS o, d.product_id AS p FROM sales_order_detail d
  JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
  JOIN product_master m ON m.product_id = d.product_id),
c AS (SELECT p, COUNT(*) AS n FROM l GROUP BY 1),
pairs AS (SELECT a.p, b.p AS q, COUNT(*) AS n FROM l a JOIN l b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT x.p AS product_id, x.q AS other_product_id, m.name AS product_name, k.name AS other_product_name,
       x.n AS order_count,
       CAST(x.n AS DOUBLE) * (SELECT COUNT(DISTINCT o) FROM l) / (CAST(c.n AS DOUBLE) * e.n) AS lift
FROM pairs x JOIN c ON c.p = x.p JOIN c e ON e.p = x.q
JOIN product_master m ON m.product_id = x.p JOIN product_master k ON k.product_id = x.q
