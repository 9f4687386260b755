-- Every path of open edges (at most 10) from assemblies named like '%gravel%', without revisits.
WITH RECURSIVE edges AS (
  SELECT bom_id, product_assembly_id AS parent, component_id AS child, per_assembly_qty AS q
  FROM bill_of_materials WHERE end_date IS NULL AND product_assembly_id IS NOT NULL),
walk(root, path, visited, comp, depth, qty) AS (
  SELECT e.parent, [e.bom_id], [e.parent, e.child], e.child, 1, e.q
  FROM edges e WHERE e.parent IN (SELECT product_id FROM product_master WHERE name ILIKE '%gravel%')
    AND e.child <> e.parent
  UNION ALL
  SELECT w.root, list_append(w.path, e.bom_id), list_append(w.visited, e.child), e.child, w.depth + 1, w.qty * e.q
  FROM walk w JOIN edges e ON e.parent = w.comp
  WHERE NOT list_contains(w.visited, e.child) AND w.depth < 10)
SELECT w.root AS root_product_id, w.path AS bom_path, w.comp AS component_product_id,
       CAST(w.depth AS INTEGER) AS depth, w.qty AS extended_qty,
       w.comp NOT IN (SELECT parent FROM edges) AS is_leaf, p.standard_cost AS unit_cost,
       w.qty * CAST(p.standard_cost AS DOUBLE) AS extended_cost
FROM walk w LEFT JOIN product_master p ON p.product_id = w.comp
