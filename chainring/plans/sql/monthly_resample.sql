-- Monthly order revenue by month end, every month from first to last, empty months 0.
WITH m AS (SELECT last_day(order_date) AS month_end, SUM(total_due) AS v FROM sales_order_header
           WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT last_day(g) AS month_end FROM (SELECT unnest(generate_series(
           date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS g
        FROM sales_order_header))
SELECT CAST(cal.month_end AS DATE) AS month_end, CAST(COALESCE(m.v, 0) AS DECIMAL(38,4)) AS value
FROM cal LEFT JOIN m ON m.month_end = cal.month_end
