-- Review count and ratings per reviewed product.
SELECT p.product_id, any_value(p.name) AS product_name, COUNT(*) AS review_count,
       AVG(CAST(r.rating AS DOUBLE)) AS avg_rating, MIN(r.rating) AS min_rating, MAX(r.rating) AS max_rating
FROM product_master p, unnest(p.reviews) AS u(r) GROUP BY p.product_id
