-- Monthly revenue with growth and a three-row moving mean.
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, SUM(total_due) AS revenue,
         COUNT(DISTINCT sales_order_id) AS orders
  FROM sales_order_header GROUP BY 1 HAVING strftime(order_date, '%Y-%m') >= '2022-01')
SELECT order_month, CAST(revenue AS DECIMAL(38,4)) AS revenue, orders,
       (CAST(revenue AS DOUBLE) / NULLIF(CAST(lag(revenue) OVER (ORDER BY order_month) AS DOUBLE), 0) - 1) * 100 AS growth_pct,
       CASE WHEN COUNT(*) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_avg_3
FROM m
