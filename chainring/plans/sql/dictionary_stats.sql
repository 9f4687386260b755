-- Values per entity type, plus a total row.
WITH d AS (WITH dept AS (SELECT d.department_name, d.shift_name FROM employee_master e, unnest(e.department_history) AS u(d)),
src AS (
  SELECT 'customer_name' AS entity_type, COALESCE(first_name || ' ' || last_name, store_name) AS value FROM sales_customer
  UNION ALL SELECT 'salesperson_name', first_name || ' ' || last_name FROM employee_master WHERE sales_ytd IS NOT NULL
  UNION ALL SELECT 'territory_name', name FROM sales_territory
  UNION ALL SELECT 'product_name', name FROM product_master
  UNION ALL SELECT 'product_category', category_name FROM product_master
  UNION ALL SELECT 'product_subcategory', subcategory_name FROM product_master
  UNION ALL SELECT 'model_name', model_name FROM product_master
  UNION ALL SELECT 'location_name', i.location_name FROM product_master p, unnest(p.inventory) AS u(i)
  UNION ALL SELECT 'vendor_name', vendor_name FROM purchase_order_line
  UNION ALL SELECT 'employee_name', first_name || ' ' || last_name FROM employee_master
  UNION ALL SELECT 'department_name', department_name FROM dept
  UNION ALL SELECT 'shift_name', shift_name FROM dept)
SELECT DISTINCT entity_type, value, lower(value) AS value_lc FROM src WHERE value IS NOT NULL AND value <> '')
SELECT entity_type, COUNT(*) AS value_count FROM d GROUP BY entity_type
UNION ALL SELECT NULL, COUNT(*) FROM d
