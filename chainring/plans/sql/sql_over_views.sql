-- The sample parameterised query: shipped-order revenue per territory group since 2024-01-01.
SELECT t.group_name AS territory_group, COUNT(*) AS orders, CAST(SUM(h.total_due) AS DECIMAL(29,4)) AS revenue
FROM sales_order_header h LEFT JOIN sales_territory t ON t.territory_id = h.territory_id
WHERE h.order_date >= TIMESTAMP '2024-01-01' AND h.status = 5
GROUP BY 1
