-- Monthly revenue points per territory name, ordered by month then value.
WITH m AS (
  SELECT strftime(h.order_date, '%Y-%m') AS order_month, h.territory_id, any_value(t.name) AS territory_name,
         CAST(SUM(h.total_due) AS DECIMAL(29,4)) AS total_revenue
  FROM sales_order_header h LEFT JOIN sales_territory t ON t.territory_id = h.territory_id GROUP BY 1, 2)
SELECT territory_name AS series, list({'x': order_month, 'y': total_revenue} ORDER BY order_month, total_revenue) AS points
FROM m GROUP BY territory_name
