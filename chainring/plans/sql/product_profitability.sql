-- The 25 products with the largest unit margin.
SELECT product_id, name AS product_name, standard_cost, list_price, list_price - standard_cost AS margin,
       CAST(list_price - standard_cost AS DOUBLE) / CAST(list_price AS DOUBLE) * 100 AS margin_pct
FROM product_master WHERE list_price > 0 AND standard_cost > 0
ORDER BY margin DESC, product_id LIMIT 25
