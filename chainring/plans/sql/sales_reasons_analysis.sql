-- Orders and revenue per sales reason; each order counts in full under each reason.
SELECT r.reason_name, COUNT(DISTINCT r.sales_order_id) AS order_count,
       CAST(SUM(r.total_due) AS DECIMAL(29,4)) AS total_revenue
FROM (SELECT h.sales_order_id, h.total_due, u.reason_name
      FROM sales_order_header h, unnest(list_distinct(h.sales_reasons)) AS u(reason_name)) r
WHERE r.reason_name IS NOT NULL
GROUP BY 1
