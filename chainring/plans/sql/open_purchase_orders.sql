-- Pending and approved orders per status and in total.
WITH po AS (SELECT purchase_order_id, max(status) AS status, max(total_due) AS total_due
            FROM purchase_order_line GROUP BY 1)
SELECT CASE status WHEN 1 THEN 'Pending' ELSE 'Approved' END AS status_name, COUNT(*) AS po_count,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS total_value
FROM po WHERE status IN (1, 2) GROUP BY 1
UNION ALL
SELECT NULL, COUNT(*), CAST(SUM(total_due) AS DECIMAL(29,4)) FROM po WHERE status IN (1, 2)
