-- Bill-of-materials edges with assembly and component names.
SELECT b.bom_id, b.product_assembly_id AS assembly_product_id, a.name AS assembly_product_name,
       b.component_id AS component_product_id, c.name AS component_product_name, b.bom_level,
       b.per_assembly_qty, b.unit_measure_code AS unit_measure, b.start_date, b.end_date
FROM bill_of_materials b
JOIN product_master c ON c.product_id = b.component_id
LEFT JOIN product_master a ON a.product_id = b.product_assembly_id
