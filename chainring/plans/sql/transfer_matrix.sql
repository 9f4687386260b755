-- Moves between consecutive assignments of different departments.
WITH h AS (
  SELECT e.employee_id, d.department_id AS id, d.department_name AS name, d.start_date AS s
  FROM employee_master e, unnest(e.department_history) AS u(d)),
o AS (SELECT *, lag(id) OVER w AS from_id, lag(name) OVER w AS from_name FROM h
      WINDOW w AS (PARTITION BY employee_id ORDER BY s, id, name))
SELECT from_id AS from_department_id, id AS to_department_id, max(from_name) AS from_department,
       max(name) AS to_department, COUNT(*) AS moves
FROM o WHERE from_id IS NOT NULL AND from_id <> id GROUP BY 1, 2
