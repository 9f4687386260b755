-- Work orders whose cost in force at start exceeds the current standard cost.
WITH periods AS (
  SELECT w.work_order_id, w.product_id, w.start_date, h.start_date AS hs, h.standard_cost AS cost,
         p.standard_cost AS current_cost
  FROM work_order w JOIN product_master p ON p.product_id = w.product_id, unnest(p.cost_history) AS u(h)
  WHERE h.start_date <= w.start_date AND (h.end_date IS NULL OR w.start_date <= h.end_date)),
pick AS (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY hs DESC) AS r FROM periods)
SELECT work_order_id, product_id, start_date, cost AS cost_at_start, current_cost,
       cost - current_cost AS cost_difference
FROM pick WHERE r = 1 AND cost > current_cost
