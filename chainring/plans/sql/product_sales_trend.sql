-- Monthly units, revenue and growth of products whose name or subcategory is like '%e-drive%'.
WITH m AS (
  SELECT strftime(h.order_date, '%Y-%m') AS order_month, d.product_id, any_value(p.name) AS product_name,
         any_value(p.subcategory_name) AS product_subcategory, SUM(d.order_qty) AS q, SUM(d.line_total) AS r
  FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
  JOIN product_master p ON p.product_id = d.product_id GROUP BY 1, 2),
t AS (SELECT order_month, CAST(SUM(q) AS BIGINT) AS units, CAST(SUM(r) AS DECIMAL(38,4)) AS revenue FROM m
      WHERE product_name ILIKE '%e-drive%' OR product_subcategory ILIKE '%e-drive%' GROUP BY 1)
SELECT order_month, units, revenue,
       (CAST(revenue AS DOUBLE) / NULLIF(CAST(lag(revenue) OVER (ORDER BY order_month) AS DOUBLE), 0) - 1) * 100 AS growth_pct
FROM t
