-- Monthly purchase, sales and work quantities of product 3000000003.
WITH t AS (SELECT DISTINCT * FROM transaction_history),
s AS (
  SELECT strftime(t.transaction_date, '%Y-%m') AS m, upper(trim(t.transaction_type)) AS k,
         COUNT(*) AS n, SUM(t.quantity) AS q
  FROM t JOIN product_master p ON p.product_id = t.product_id
  WHERE t.product_id = 3000000003 GROUP BY 1, 2)
SELECT m AS transaction_month,
       CAST(COALESCE(SUM(q) FILTER (WHERE k = 'P'), 0) AS BIGINT) AS purchase_qty,
       CAST(COALESCE(SUM(q) FILTER (WHERE k = 'S'), 0) AS BIGINT) AS sales_qty,
       CAST(COALESCE(SUM(q) FILTER (WHERE k = 'W'), 0) AS BIGINT) AS work_qty,
       CAST(COALESCE(SUM(q) FILTER (WHERE k = 'P'), 0) - COALESCE(SUM(q) FILTER (WHERE k = 'S'), 0)
            - COALESCE(SUM(q) FILTER (WHERE k = 'W'), 0) AS BIGINT) AS net_change,
       CAST(SUM(n) AS BIGINT) AS transaction_count
FROM s WHERE m >= '2022-01' GROUP BY m
