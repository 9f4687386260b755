-- Stock per product and location.
SELECT p.product_id, p.name AS product_name, i.location_id, i.location_name, i.shelf, i.bin,
       i.quantity
FROM product_master p, unnest(p.inventory) AS u(i)
