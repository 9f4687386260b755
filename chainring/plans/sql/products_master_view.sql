-- Product catalogue with an active or discontinued status.
SELECT product_id, name AS product_name, product_number, color, standard_cost, list_price, size,
       weight, subcategory_id, subcategory_name AS product_subcategory, category_id,
       category_name AS product_category, model_id, model_name, sell_start_date, sell_end_date,
       discontinued_date,
       CASE WHEN discontinued_date IS NULL THEN 'Active' ELSE 'Discontinued' END AS product_status
FROM product_master
