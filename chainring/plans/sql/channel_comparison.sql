-- Orders, revenue and mean value per online flag.
SELECT online_order_flag, COUNT(*) AS order_count, CAST(SUM(total_due) AS DECIMAL(29,4)) AS total_revenue,
       CAST(SUM(total_due) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM sales_order_header GROUP BY 1
