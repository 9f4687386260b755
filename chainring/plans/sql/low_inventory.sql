-- Stock below 100 of active products, with its value.
SELECT p.product_id, i.location_id, p.name AS product_name, p.category_name AS product_category,
       i.location_name, i.quantity, p.list_price, i.quantity * p.list_price AS stock_value
FROM product_master p, unnest(p.inventory) AS u(i)
WHERE p.discontinued_date IS NULL AND i.quantity < 100
