-- Current cost, price and margin per product and cost-history period.
SELECT p.product_id, p.name AS product_name, p.standard_cost AS current_standard_cost,
       p.list_price AS current_list_price, p.list_price - p.standard_cost AS current_margin,
       CASE WHEN p.list_price > 0
            THEN CAST(p.list_price - p.standard_cost AS DOUBLE) / CAST(p.list_price AS DOUBLE) * 100
            ELSE 0.0 END AS current_margin_pct,
       struct_extract(u.h, 'start_date') AS cost_start_date,
       struct_extract(u.h, 'end_date') AS cost_end_date,
       struct_extract(u.h, 'standard_cost') AS historical_cost
FROM product_master p
LEFT JOIN LATERAL (SELECT unnest(p.cost_history) AS h) u ON TRUE
