-- Monthly spend since 2022-01 with growth, three-row mean, deviation and volatile flags.
WITH orders AS (
  SELECT purchase_order_id, strftime(order_date, '%Y-%m') AS order_month, vendor_id,
         SUM(total_due) AS line_spend, COUNT(*) AS lines
  FROM purchase_order_line GROUP BY 1, 2, 3),
m AS (SELECT order_month, CAST(SUM(line_spend) AS DECIMAL(29,4)) AS total_spend, COUNT(*) AS po_count
      FROM orders GROUP BY 1 HAVING order_month >= '2022-01'),
g AS (
  SELECT order_month, total_spend, po_count,
         (CAST(total_spend AS DOUBLE) / NULLIF(CAST(lag(total_spend) OVER (ORDER BY order_month) AS DOUBLE), 0) - 1) * 100 AS growth_pct,
         CASE WHEN COUNT(*) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
              THEN AVG(CAST(total_spend AS DOUBLE)) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_avg_3
  FROM m)
SELECT *, (CAST(total_spend AS DOUBLE) - rolling_avg_3) / NULLIF(rolling_avg_3, 0) * 100 AS deviation_pct,
       COALESCE(abs(growth_pct) > 20, FALSE) AS volatile
FROM g
