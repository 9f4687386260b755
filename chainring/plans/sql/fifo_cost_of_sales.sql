-- One row per unit: the n-th unit sold meets the n-th unit received.
WITH t AS (
    SELECT transaction_id, any_value(product_id) AS product_id, any_value(transaction_date) AS moved,
           any_value(quantity) AS quantity, any_value(actual_cost) AS cost,
           any_value(upper(trim(transaction_type))) AS kind
    FROM transaction_history GROUP BY transaction_id),
units AS (SELECT *, unnest(range(quantity)) AS i FROM t WHERE quantity > 0 AND kind IN ('P', 'W', 'S')),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, kind = 'S' ORDER BY moved, transaction_id, i) AS n FROM units)
SELECT s.product_id, p.name AS product_name, strftime(s.moved, '%Y-%m') AS sale_month, count(*) AS units_sold,
       count(r.cost) AS costed_units, coalesce(sum(r.cost), 0) AS cost_of_sales
FROM numbered s
LEFT JOIN numbered r ON r.product_id = s.product_id AND r.n = s.n AND r.kind <> 'S'
LEFT JOIN product_master p ON p.product_id = s.product_id
WHERE s.kind = 'S' GROUP BY ALL
