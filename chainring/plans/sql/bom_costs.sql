-- Direct components of assemblies whose name contains 'gravel' (any case).
SELECT b.bom_id, a.name AS assembly_product_name, b.component_id AS component_product_id,
       c.name AS component_product_name, b.bom_level, b.per_assembly_qty, c.standard_cost,
       b.per_assembly_qty * CAST(c.standard_cost AS DOUBLE) AS extended_cost
FROM bill_of_materials b JOIN product_master c ON c.product_id = b.component_id
JOIN product_master a ON a.product_id = b.product_assembly_id
WHERE a.name ILIKE '%gravel%'
