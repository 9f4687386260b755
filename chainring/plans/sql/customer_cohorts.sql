WITH o AS (
    SELECT customer_id, total_due, date_trunc('month', order_date) AS m,
           min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS c
    FROM sales_order_header),
sizes AS (SELECT c, count(DISTINCT customer_id) AS n FROM o GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, date_diff('month', c, m) AS months_since, n AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) * 100.0 / n AS retention_pct,
       sum(total_due) AS revenue,
       (SELECT sum(p.total_due) FROM o p WHERE p.c = o.c AND p.m <= o.m)::DOUBLE / n AS lifetime_value
FROM o JOIN sizes USING (c) GROUP BY c, m, n
