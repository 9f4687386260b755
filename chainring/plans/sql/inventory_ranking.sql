-- Stock per location ranked largest first.
SELECT i.location_id, max(i.location_name) AS location_name, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT p.product_id) AS product_count,
       CAST(row_number() OVER (ORDER BY SUM(i.quantity) DESC, i.location_id) AS INTEGER) AS stock_rank
FROM product_master p, unnest(p.inventory) AS u(i) GROUP BY i.location_id
