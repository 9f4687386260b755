-- Category revenue, units, products and share over 2024.
WITH m AS (
  SELECT strftime(h.order_date, '%Y-%m') AS order_month, d.product_id, any_value(p.name) AS product_name,
         any_value(p.category_name) AS product_category, SUM(d.line_total) AS total_revenue,
         SUM(d.order_qty) AS total_quantity
  FROM sales_order_detail d JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
  JOIN product_master p ON p.product_id = d.product_id GROUP BY 1, 2),
c AS (
  SELECT product_category, SUM(total_revenue) AS total_revenue, SUM(total_quantity) AS total_units,
         COUNT(DISTINCT product_name) AS product_count, COUNT(*) AS n
  FROM m WHERE order_month BETWEEN '2024-01' AND '2024-12' GROUP BY 1)
SELECT product_category, CAST(total_revenue AS DECIMAL(38,4)) AS total_revenue,
       CAST(total_units AS BIGINT) AS total_units, product_count,
       CAST(total_revenue AS DOUBLE) / n AS avg_revenue_per_product_month,
       CAST(total_revenue AS DOUBLE) / (SELECT CAST(SUM(total_revenue) AS DOUBLE) FROM c) * 100 AS revenue_share_pct
FROM c
