-- Monthly count, quantity and cost of stock movements per product and cleaned type code.
SELECT strftime(t.transaction_date, '%Y-%m') AS transaction_month, t.product_id,
       any_value(p.name) AS product_name, upper(trim(t.transaction_type)) AS transaction_type,
       COUNT(*) AS transaction_count, CAST(SUM(t.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(t.actual_cost * t.quantity) AS DECIMAL(38,4)) AS total_cost
FROM (SELECT DISTINCT * FROM transaction_history) t
JOIN product_master p ON p.product_id = t.product_id
GROUP BY 1, 2, 4
