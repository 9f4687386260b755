-- Territory totals over months since 2024-01.
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, territory_id,
         COUNT(DISTINCT sales_order_id) AS order_count, SUM(total_due) AS total_revenue
  FROM sales_order_header GROUP BY 1, 2)
SELECT m.territory_id, any_value(t.name) AS territory_name,
       CAST(SUM(total_revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(SUM(order_count) AS BIGINT) AS order_count, COUNT(*) AS active_months,
       CAST(SUM(total_revenue) AS DOUBLE) / COUNT(*) AS avg_monthly_revenue
FROM m LEFT JOIN sales_territory t ON t.territory_id = m.territory_id
WHERE order_month >= '2024-01' GROUP BY m.territory_id
