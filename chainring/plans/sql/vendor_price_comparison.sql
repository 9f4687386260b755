WITH b AS (
    SELECT product_id, vendor_id, any_value(vendor_name) AS vendor_name, sum(order_qty)::BIGINT AS units,
           sum(line_total) AS spend, sum(line_total)::DOUBLE / nullif(sum(order_qty), 0) AS mean_price
    FROM purchase_order_line GROUP BY ALL),
low AS (SELECT product_id, min(mean_price) AS lowest_price FROM b GROUP BY product_id)
SELECT b.product_id, vendor_id, p.name AS product_name, vendor_name, units, spend, mean_price, lowest_price,
       units * (mean_price - lowest_price) AS potential_saving
FROM b JOIN low USING (product_id) LEFT JOIN product_master p ON p.product_id = b.product_id
