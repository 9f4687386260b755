-- One row per product review.
SELECT r.review_id, p.product_id, p.name AS product_name, r.reviewer_name, r.review_date,
       r.email_address, r.rating, r.comments
FROM product_master p, unnest(p.reviews) AS u(r)
