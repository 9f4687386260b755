-- Work orders, scrapped units and share of all scrap per reason.
WITH w AS (
  SELECT CASE WHEN w.scrap_reason_id IS NOT NULL THEN w.scrap_reason END AS scrap_reason, w.scrapped_qty
  FROM work_order w JOIN product_master p ON p.product_id = w.product_id)
SELECT scrap_reason, COUNT(*) AS work_orders, CAST(SUM(scrapped_qty) AS BIGINT) AS scrapped_units,
       CAST(SUM(scrapped_qty) AS DOUBLE) / NULLIF((SELECT SUM(scrapped_qty) FROM w), 0) * 100 AS scrap_share_pct
FROM w GROUP BY scrap_reason
